inbox AS (
    SELECT
        message_id, client_id, received_at, text AS raw_text,
        timezone('UTC', received_at)::DATE AS day,
        date_trunc('week', timezone('UTC', received_at))::DATE AS week_start,
        ${normalized_text} AS text
    FROM (SELECT DISTINCT * FROM inbox_messages)
),
messages AS (SELECT * REPLACE (coalesce(text, '') AS text) FROM inbox)
