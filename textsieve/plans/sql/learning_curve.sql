WITH ${merged_corpus},
drawn AS (SELECT *, ${draw} / 4294967296 AS u FROM merged_corpus),
models AS (SELECT unnest([20, 40, 60, 80]) AS model, 10000 AS width, 1.0::DOUBLE AS smoothing),
training AS (SELECT model, text, label FROM models JOIN drawn ON u < model / 100),
scoring AS (SELECT model, text, label FROM models, drawn WHERE u >= 0.8),
${naive_bayes}
SELECT model AS train_percent, train_rows, ${cells}, ${accuracy} AS accuracy
FROM priors LEFT JOIN (FROM scoring JOIN scores USING (model, text)) USING (model)
GROUP BY model, train_rows
