calls AS (
    SELECT DISTINCT
        * REPLACE (CASE WHEN isfinite(latency_ms) THEN latency_ms END AS latency_ms),
        timezone('UTC', called_at)::DATE AS day,
        date_trunc('week', timezone('UTC', called_at))::DATE AS week_start
    FROM prediction_log
),
judged_calls AS (SELECT * FROM calls WHERE label IN (0, 1) AND prediction IN (0, 1)),
probable_calls AS (
    SELECT *, least(floor(10 * spam_probability), 9)::INT AS bin
    FROM calls
    WHERE spam_probability BETWEEN 0 AND 1
),
scored_calls AS (SELECT * FROM probable_calls WHERE label IN (0, 1))
