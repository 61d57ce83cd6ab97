WITH ${sources},
${contributions},
holdings AS (
    SELECT text, dataset_id, max(label) AS label FROM clean_contributions GROUP BY ALL
    UNION ALL SELECT text, NULL, label FROM source_corpus
),
outcomes AS (
    SELECT own.dataset_id, own.text, own.label, max(other.label) AS label_without
    FROM holdings own
    LEFT JOIN holdings other
        ON own.text = other.text AND own.dataset_id IS DISTINCT FROM other.dataset_id
    WHERE own.dataset_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    dataset_id, count(*) AS texts,
    count(*) FILTER (label_without IS NULL) AS deleted,
    count(*) FILTER (label_without < label) AS relabelled
FROM outcomes
GROUP BY dataset_id
