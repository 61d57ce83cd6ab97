-- From corpus(text, label) and unseen(text): the default model of the corpus's training side.
models AS (SELECT 1 AS model, 10000 AS width, 1.0::DOUBLE AS smoothing),
training AS (SELECT 1 AS model, text, label FROM corpus WHERE ${is_training}),
scoring AS (SELECT 1 AS model, text FROM unseen),
${naive_bayes}
