WITH ${merged_corpus}
SELECT
    text, merged.label,
    CASE
        WHEN stored.label IS NULL THEN 'inserted'
        WHEN stored.label < merged.label THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM merged_corpus merged LEFT JOIN source_corpus stored USING (text)
