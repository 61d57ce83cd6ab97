WITH ${calls}
SELECT
    model_version, bin, count(*) AS n, avg(spam_probability) AS mean_probability,
    avg(label) AS spam_rate, avg((spam_probability - label) ** 2) AS brier
FROM scored_calls
GROUP BY model_version, bin
