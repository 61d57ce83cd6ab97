WITH ${sources},
${inbox},
unseen AS (FROM messages),
${source_model}
SELECT message_id, token, uses * idf * (spam_weight - ham_weight) AS push
FROM (SELECT message_id, md5(text) AS text_id FROM messages JOIN scores USING (text) WHERE prediction = 1)
JOIN hashed_tokens USING (text_id)
JOIN weights USING (bucket)
WHERE token <> '' AND push > 0
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY round(push, 6) DESC, token) <= 3
