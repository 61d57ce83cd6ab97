WITH ${sources},
models AS (SELECT source AS model, 10000 AS width, 1.0::DOUBLE AS smoothing FROM source_names),
training AS (
    SELECT model, text, max(label) AS label FROM models JOIN clean_sources ON source <> model GROUP BY ALL
),
scoring AS (
    FROM (SELECT source AS model, text, max(label) AS label FROM clean_sources GROUP BY ALL)
    ANTI JOIN training USING (model, text)
),
${naive_bayes}
SELECT model AS source, train_rows, ${cells}, ${accuracy} AS accuracy
FROM priors LEFT JOIN (FROM scoring JOIN scores USING (model, text)) USING (model)
GROUP BY model, train_rows
