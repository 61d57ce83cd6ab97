WITH ${inbox}
SELECT
    feedback_id, message_id, client_id, raw_text AS text, (label = 'spam')::INT AS label,
    (epoch_us(reported_at) - epoch_us(received_at)) // 1000000 AS delay_seconds
FROM label_feedback JOIN inbox USING (message_id)
WHERE label IN ('spam', 'ham')
    AND epoch_us(reported_at) - epoch_us(received_at) BETWEEN 0 AND 168 * 3600000000
