WITH ${calls},
timed AS (
    SELECT
        endpoint, status, time_bucket(INTERVAL 1 HOUR, timezone('UTC', called_at)) AS hour,
        CASE WHEN latency_ms > 0 THEN latency_ms END AS ms,
        geomean(ms) OVER (PARTITION BY endpoint) AS usual_ms
    FROM calls
),
degraded AS (
    SELECT endpoint, hour
    FROM timed
    GROUP BY endpoint, hour
    HAVING count(*) FILTER (status >= 500) >= greatest(3, count(*) / 10)
        OR count(ms) >= 3 AND geomean(ms) >= 3 * max(usual_ms)
),
openings AS (
    SELECT *, CASE
        WHEN lag(hour) OVER (PARTITION BY endpoint ORDER BY hour) IS DISTINCT FROM hour - INTERVAL 1 HOUR
        THEN hour END AS opens
    FROM degraded
),
runs AS (SELECT *, max(opens) OVER (PARTITION BY endpoint ORDER BY hour) AS started FROM openings)
SELECT
    runs.endpoint, timezone('UTC', started) AS started_at,
    timezone('UTC', max(runs.hour) + INTERVAL 1 HOUR) AS ended_at, count(*) AS calls,
    count(*) FILTER (status >= 500) AS failed_calls, geomean(ms) AS typical_ms, max(usual_ms) AS usual_ms
FROM runs JOIN timed ON runs.hour = timed.hour AND runs.endpoint IS NOT DISTINCT FROM timed.endpoint
GROUP BY runs.endpoint, started
