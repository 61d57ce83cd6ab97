WITH ${merged_corpus},
${inbox},
unseen AS (FROM messages),
${two_models}
SELECT message_id, model AS model_version, prediction, margin
FROM (SELECT *, CASE WHEN day < DATE '2025-02-03' THEN 1 ELSE 2 END AS model FROM messages)
JOIN scores USING (model, text)
