WITH ${sources},
folded AS (SELECT *, ${draw} % 5 AS fold FROM source_corpus),
models AS (
    SELECT concat_ws('/', width, smoothing, fold) AS model, width, smoothing::DOUBLE AS smoothing, fold
    FROM
        (VALUES (1000), (10000), (100000)) AS widths(width),
        (VALUES (0.1), (1), (10)) AS smoothings(smoothing),
        range(5) AS folds(fold)
),
training AS (SELECT model, text, label FROM models JOIN folded ON models.fold <> folded.fold),
scoring AS (SELECT model, text, label FROM models JOIN folded USING (fold)),
${naive_bayes}
SELECT
    width AS num_features, smoothing, count(*) AS corpus_rows,
    count(*) FILTER (label = prediction) AS correct,
    row_number() OVER (ORDER BY correct DESC, width, smoothing) = 1 AS best
FROM scoring JOIN scores USING (model, text) JOIN models USING (model)
GROUP BY width, smoothing
