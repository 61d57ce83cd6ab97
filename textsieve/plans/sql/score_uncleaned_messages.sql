WITH ${sources},
${inbox},
lowered AS (
    SELECT message_id, ${lowered_text} AS text
    FROM (SELECT message_id, coalesce(raw_text, '') AS text FROM inbox)
),
unseen AS (SELECT text FROM messages UNION SELECT text FROM lowered),
${source_model}
SELECT
    message_id, raw.prediction AS raw_prediction, raw.margin AS raw_margin,
    clean.prediction AS clean_prediction
FROM (FROM lowered JOIN scores USING (text)) raw
JOIN (FROM messages JOIN scores USING (text)) clean USING (message_id)
