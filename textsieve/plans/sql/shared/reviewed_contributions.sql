${contributions},
reviewed_contributions AS (
    FROM clean_contributions JOIN (
        SELECT
            dataset_id,
            5 * count(*) FILTER (recognised AND length(text) > 10) < 4 * count(*) AS withdrawn
        FROM normalized_contributions
        GROUP BY dataset_id
    ) USING (dataset_id)
)
