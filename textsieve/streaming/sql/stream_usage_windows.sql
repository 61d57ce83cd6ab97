WITH ${calls}
SELECT
    to_timestamp((epoch_us(called_at) // 900000000 - steps_back) * 900) AS window_start, endpoint,
    count(*) AS calls, count(*) FILTER (status >= 400) AS errors,
    avg(latency_ms) AS mean_ms, max(latency_ms) AS max_ms
FROM calls, range(4) AS steps(steps_back)
GROUP BY window_start, endpoint
