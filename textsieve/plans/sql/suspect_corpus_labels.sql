WITH ${sources},
folded AS (SELECT *, ${draw} % 5 AS model FROM source_corpus),
models AS (SELECT unnest(range(5)) AS model, 10000 AS width, 1.0::DOUBLE AS smoothing),
training AS (SELECT models.model, text, label FROM models JOIN folded ON models.model <> folded.model),
scoring AS (FROM folded),
${naive_bayes},
holders AS (SELECT text, list_sort(list(DISTINCT source)) AS sources FROM clean_sources GROUP BY text)
SELECT text, label, margin, sources
FROM folded JOIN scores USING (model, text) JOIN holders USING (text)
WHERE prediction <> label AND abs(margin) >= ln(1000)
