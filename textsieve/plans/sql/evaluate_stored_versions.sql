WITH ${merged_corpus},
corpora AS (
    SELECT 1 AS run, 'sources' AS test_set, * FROM source_corpus
    UNION ALL SELECT 2, 'merged', * FROM merged_corpus
    UNION ALL SELECT 3, 'contributions', text, max(label) FROM clean_contributions GROUP BY text
),
runs AS (
    SELECT
        run, count(text) AS corpus_rows,
        list((text, label) ORDER BY text) FILTER (${is_training}) AS learned
    FROM (SELECT unnest([1, 2, 3]) AS run) LEFT JOIN corpora USING (run)
    GROUP BY run
),
versions AS (
    SELECT row_number() OVER (ORDER BY run)::INT AS model, run, corpus_rows
    FROM (FROM runs QUALIFY run = min(run) OVER (PARTITION BY learned))
),
models AS (SELECT model, 10000 AS width, 1.0::DOUBLE AS smoothing FROM versions),
training AS (SELECT model, text, label FROM corpora JOIN versions USING (run) WHERE ${is_training}),
scoring AS (SELECT model, test_set, text, label FROM models, corpora WHERE NOT ${is_training}),
${naive_bayes},
holdout AS (FROM scoring JOIN scores USING (model, text)),
outcomes AS (SELECT model, test_set, ${cells}, ${accuracy} AS accuracy FROM holdout GROUP BY ALL),
areas AS (
    SELECT
        model, test_set, avg((sign(round(spam.margin, 9) - round(ham.margin, 9)) + 1) / 2) AS auc
    FROM holdout spam JOIN holdout ham USING (model, test_set)
    WHERE spam.label = 1 AND ham.label = 0
    GROUP BY ALL
)
SELECT model AS model_version, test_set, corpus_rows, accuracy, ${weighted_f1} AS weighted_f1, auc
FROM (SELECT *, unnest(['sources', 'merged', 'contributions']) AS test_set FROM versions)
LEFT JOIN outcomes USING (model, test_set)
LEFT JOIN areas USING (model, test_set)
