WITH ${calls}
SELECT
    week_start, client_id,
    row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, client_id)::INT AS rank,
    count(*) AS calls,
    count(*) / any_value(all_calls) AS share,
    count(*) FILTER (prediction = 1) AS flagged,
    count(*) FILTER (status >= 400) AS errors,
    quantile_cont(latency_ms, 0.95) AS p95_ms
FROM (SELECT *, count(*) OVER (PARTITION BY week_start) AS all_calls FROM calls)
WHERE client_id IS NOT NULL
GROUP BY week_start, client_id
QUALIFY rank <= 10
