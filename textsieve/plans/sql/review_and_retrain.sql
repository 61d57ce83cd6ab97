WITH ${sources},
${contributions},
accepted AS (
    SELECT dataset_id FROM normalized_contributions
    GROUP BY dataset_id
    HAVING 5 * count(*) FILTER (recognised AND length(text) > 10) >= 4 * count(*)
),
corpus AS (
    SELECT text, max(label) AS label
    FROM (
        FROM source_corpus
        UNION ALL
        SELECT text, label FROM clean_contributions JOIN accepted USING (dataset_id) WHERE recognised
    )
    GROUP BY text
),
${holdout}
SELECT
    (SELECT count(*) FROM accepted) AS accepted_datasets,
    (SELECT count(*) FROM corpus) AS corpus_rows,
    ${cells}
FROM holdout
