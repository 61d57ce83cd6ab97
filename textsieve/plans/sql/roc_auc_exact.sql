WITH ${calls},
ranked AS (
    SELECT
        model_version, label,
        rank() OVER (PARTITION BY model_version ORDER BY spam_probability)
            + (count(*) OVER (PARTITION BY model_version, spam_probability) - 1) / 2 AS midrank
    FROM scored_calls
)
SELECT
    model_version, count(*) FILTER (label = 1) AS n_spam, count(*) FILTER (label = 0) AS n_ham,
    (sum(midrank * label) - n_spam * (n_spam + 1) / 2) / nullif(n_spam * n_ham, 0) AS auc
FROM ranked
GROUP BY model_version
