WITH ${sources},
${reviewed_contributions},
copies AS (
    SELECT text, label, false AS withdrawn FROM source_corpus
    UNION ALL SELECT text, label, withdrawn FROM reviewed_contributions
),
texts AS (
    SELECT
        text, max(label) AS old_label, max(label) FILTER (NOT withdrawn) AS new_label,
        count(*) FILTER (withdrawn) AS withdrawn_copies
    FROM copies
    GROUP BY text
)
SELECT
    text, IF(new_label IS NULL, 'deleted', 'relabelled') AS change,
    old_label, new_label, withdrawn_copies
FROM texts
WHERE old_label IS DISTINCT FROM new_label
