WITH ${sources},
${inbox},
unseen AS (FROM messages),
${source_model}
SELECT message_id, 1 AS model_version, prediction, margin FROM messages JOIN scores USING (text)
