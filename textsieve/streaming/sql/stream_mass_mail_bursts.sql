WITH ${inbox},
paused AS (
    SELECT
        text, client_id, received_at,
        epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY text ORDER BY received_at)
            > 72 * 3600000000 AS after_pause
    FROM inbox
    WHERE length(text) > 10
)
SELECT
    text, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS messages,
    count(DISTINCT client_id) AS clients
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY text ORDER BY received_at) AS burst
    FROM paused
)
GROUP BY text, burst
HAVING count(*) >= 3
