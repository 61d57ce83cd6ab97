WITH ${sources},
${inbox},
unseen AS (FROM messages),
${source_model}
SELECT message_id, received_at, prediction, margin FROM messages JOIN scores USING (text)
