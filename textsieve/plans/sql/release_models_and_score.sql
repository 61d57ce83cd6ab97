WITH ${merged_corpus},
${confirmed},
models AS (SELECT unnest([1, 2, 3]) AS model, 10000 AS width, 1.0::DOUBLE AS smoothing),
training AS (
    FROM (
        SELECT 1 AS model, * FROM source_corpus
        UNION ALL SELECT 2, * FROM merged_corpus
        UNION ALL SELECT 3, text, max(label) FROM clean_contributions GROUP BY text
    )
    WHERE ${is_training}
),
scoring AS (SELECT model, text FROM models, messages),
${naive_bayes},
live AS (
    SELECT model
    FROM models LEFT JOIN (FROM confirmed JOIN scores USING (text)) USING (model)
    GROUP BY model
    ORDER BY count(*) FILTER (label = prediction) DESC, model
    LIMIT 1
)
SELECT message_id, model AS model_version, prediction, margin
FROM messages JOIN scores USING (text) JOIN live USING (model)
