WITH ${sources},
${inbox},
unseen AS (FROM messages),
${source_model}
SELECT message_id, prediction, spam_probability FROM messages JOIN scores USING (text)
