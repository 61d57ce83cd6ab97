WITH ${contributions},
conflicts AS (
    SELECT dataset_id FROM clean_contributions WHERE recognised
    GROUP BY dataset_id, text HAVING count(DISTINCT label) = 2
)
SELECT
    dataset_id,
    count(*) AS n_rows,
    count(*) FILTER (text IS NULL OR length(text) <= 10) AS bad_texts,
    count(*) FILTER (NOT recognised) AS bad_labels,
    count(*) FILTER (recognised AND length(text) > 10) AS usable_rows,
    count(DISTINCT text) FILTER (recognised AND length(text) > 10) AS distinct_texts,
    (SELECT count(*) FROM conflicts c WHERE c.dataset_id = n.dataset_id) AS conflicting_texts,
    5 * usable_rows >= 4 * n_rows AS passed
FROM normalized_contributions n
GROUP BY dataset_id
