WITH ${merged_corpus},
${inbox},
unseen AS (FROM messages),
${two_models}
SELECT
    message_id, client_id,
    max(prediction) FILTER (model = 1) AS old_prediction,
    max(prediction) FILTER (model = 2) AS new_prediction
FROM messages JOIN scores USING (text)
GROUP BY message_id, client_id
HAVING old_prediction <> new_prediction
