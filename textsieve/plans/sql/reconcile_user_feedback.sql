WITH ${sources},
${confirmed},
reported AS (SELECT text, max(label) AS said FROM confirmed WHERE length(text) > 10 GROUP BY text)
SELECT
    text, IF(label IS NULL, 'inserted', 'relabelled') AS change,
    label AS old_label, said AS new_label
FROM reported LEFT JOIN source_corpus USING (text)
WHERE label IS NULL OR said > label
