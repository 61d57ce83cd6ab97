WITH ${calls}
SELECT
    day,
    count(*) AS calls,
    count(*) FILTER (status >= 400) AS errors,
    count(DISTINCT client_id) AS clients,
    count(*) FILTER (prediction = 1) AS flagged,
    avg(latency_ms) AS mean_latency_ms,
    count(*) FILTER (is_judged) AS judged,
    coalesce(${accuracy} FILTER (is_judged), 0) AS accuracy,
    coalesce(avg(label) FILTER (is_judged AND prediction = 1), 0) AS spam_precision,
    coalesce(avg(prediction) FILTER (is_judged AND label = 1), 0) AS spam_recall
FROM (SELECT *, label IN (0, 1) AND prediction IN (0, 1) AS is_judged FROM calls)
GROUP BY day
