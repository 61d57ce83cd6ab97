WITH ${all_copies},
published AS (SELECT text, max(label) AS published_label FROM copies WHERE NOT withdrawn GROUP BY text)
SELECT
    text, origin, dataset_id,
    count(*) FILTER (label = 0) AS ham_rows, count(*) FILTER (label = 1) AS spam_rows,
    withdrawn, published_label
FROM copies LEFT JOIN published USING (text)
GROUP BY ALL
