WITH ${sources},
${inbox},
unseen AS (FROM messages),
${source_model}
SELECT day, client_id, count(*) AS messages, count(*) FILTER (prediction = 1) AS flagged
FROM messages JOIN scores USING (text)
GROUP BY day, client_id
