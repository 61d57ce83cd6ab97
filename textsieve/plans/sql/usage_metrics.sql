WITH ${calls}
SELECT
    day, endpoint, count(*) AS calls, avg(latency_ms) AS mean_ms,
    quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms
FROM calls
GROUP BY day, endpoint
