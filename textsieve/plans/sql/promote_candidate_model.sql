WITH ${merged_corpus},
${inbox},
${latest_feedback},
unseen AS (
    SELECT text, (label = 'spam')::INT AS label
    FROM messages JOIN latest_feedback USING (message_id)
    WHERE label IN ('spam', 'ham')
),
${two_models}
SELECT
    model AS model_version, count(label) AS messages, count(*) FILTER (label = prediction) AS correct,
    row_number() OVER (ORDER BY correct DESC, model) = 1 AS live
FROM models LEFT JOIN (FROM unseen JOIN scores USING (text)) USING (model)
GROUP BY model
