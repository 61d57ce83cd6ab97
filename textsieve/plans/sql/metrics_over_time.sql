WITH ${calls}
SELECT
    day, count(*) AS n, ${accuracy} AS accuracy,
    coalesce(avg(label) FILTER (prediction = 1), 0) AS spam_precision,
    coalesce(avg(prediction) FILTER (label = 1), 0) AS spam_recall
FROM judged_calls
GROUP BY day
