WITH ${sources},
${contributions},
models AS (
    SELECT DISTINCT week_start AS model, 10000 AS width, 1.0::DOUBLE AS smoothing
    FROM normalized_contributions
),
training AS (
    SELECT model, text, max(label) AS label
    FROM (
        SELECT model, text, label FROM models, source_corpus
        UNION ALL SELECT model, text, label FROM models JOIN clean_contributions ON week_start < model
    )
    GROUP BY ALL
),
scoring AS (
    FROM (SELECT week_start AS model, text, max(label) AS label FROM clean_contributions GROUP BY ALL)
    ANTI JOIN training USING (model, text)
),
${naive_bayes}
SELECT
    model AS week_start, row_number() OVER (ORDER BY model)::INT AS model_version, train_rows,
    ${cells}
FROM priors LEFT JOIN (FROM scoring JOIN scores USING (model, text)) USING (model)
GROUP BY model, train_rows
