WITH ${sources},
corpus AS (
    SELECT
        text,
        max(IF(source = 'opinion_reviews', coalesce(contains(raw_label, 'deceptive'), false)::INT, label))
            AS label,
        IF(${is_training}, ${draw} % 5, 5) AS fold
    FROM clean_sources
    GROUP BY text
),
-- Fold 5 is the test side, and its models learn from all five others.
models AS (
    SELECT concat_ws('/', width, smoothing, fold) AS model, width, smoothing::DOUBLE AS smoothing, fold
    FROM
        (VALUES (1000), (10000), (100000)) AS widths(width),
        (VALUES (0.1), (1), (10)) AS smoothings(smoothing),
        range(6) AS folds(fold)
),
training AS (
    SELECT model, text, label FROM models JOIN corpus ON corpus.fold NOT IN (models.fold, 5)
),
scoring AS (SELECT model, text, label FROM models JOIN corpus USING (fold)),
${naive_bayes},
judged AS (FROM scoring JOIN scores USING (model, text) JOIN models USING (model)),
winner AS (
    SELECT width, smoothing, count(*) FILTER (fold < 5 AND label = prediction) AS cv_correct
    FROM judged
    GROUP BY width, smoothing
    ORDER BY cv_correct DESC, width, smoothing
    LIMIT 1
)
SELECT width AS num_features, smoothing, cv_correct, ${cells}
FROM winner LEFT JOIN (FROM judged WHERE fold = 5) USING (width, smoothing)
GROUP BY width, smoothing, cv_correct
