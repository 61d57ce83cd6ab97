-- From unseen(text): the scores of model 1, of the sources, and of model 2, of the merged corpus.
models AS (SELECT unnest([1, 2]) AS model, 10000 AS width, 1.0::DOUBLE AS smoothing),
training AS (
    FROM (SELECT 1 AS model, * FROM source_corpus UNION ALL SELECT 2, * FROM merged_corpus)
    WHERE ${is_training}
),
scoring AS (SELECT model, text FROM models, unseen),
${naive_bayes}
