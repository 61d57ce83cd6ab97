WITH ${merged_corpus},
${confirmed},
corpora AS (
    SELECT 1 AS model, * FROM source_corpus
    UNION ALL SELECT 2, * FROM merged_corpus
    UNION ALL SELECT 3, text, max(label)
    FROM (FROM merged_corpus UNION ALL FROM confirmed WHERE length(text) > 10)
    GROUP BY text
),
models AS (SELECT unnest([1, 2, 3]) AS model, 10000 AS width, 1.0::DOUBLE AS smoothing),
training AS (FROM corpora WHERE ${is_training}),
scoring AS (FROM corpora WHERE NOT ${is_training}),
${naive_bayes},
holdout AS (FROM scoring JOIN scores USING (model, text)),
outcomes AS (SELECT model, ${cells}, ${accuracy} AS accuracy FROM holdout GROUP BY model),
areas AS (
    SELECT model, avg((sign(round(spam.margin, 9) - round(ham.margin, 9)) + 1) / 2) AS auc
    FROM holdout spam JOIN holdout ham USING (model)
    WHERE spam.label = 1 AND ham.label = 0
    GROUP BY model
)
SELECT model AS model_version, corpus_rows, accuracy, ${weighted_f1} AS weighted_f1, auc
FROM (SELECT model, count(*) AS corpus_rows FROM corpora GROUP BY model)
LEFT JOIN outcomes USING (model)
LEFT JOIN areas USING (model)
