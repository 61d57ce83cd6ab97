WITH ${sources},
${inbox},
${latest_feedback},
unseen AS (
    SELECT DISTINCT message_id, received_at, text, lower(host) AS host
    FROM (
        SELECT *, unnest(regexp_extract_all(
            raw_text,
            '[hH][tT][tT][pP][sS]?://(?:[^ \t-\r/?#@]*@)?([a-zA-Z0-9-]+(?:\.[a-zA-Z0-9-]+)+)',
            1
        )) AS host
        FROM messages
    )
),
${source_model}
SELECT
    host, count(*) AS messages, count(*) FILTER (prediction = 1) AS flagged,
    count(*) FILTER (label = 'spam') AS reported_spam, count(*) FILTER (label = 'ham') AS reported_ham,
    count(*) FILTER (label = 'spam' AND prediction = 0) AS missed_spam,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM unseen JOIN scores USING (text) LEFT JOIN latest_feedback USING (message_id)
GROUP BY host
