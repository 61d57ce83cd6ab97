WITH ${sources}
SELECT
    label, ['ham', 'spam'][label + 1] AS class_name, count(*) AS n_texts,
    count(*) / (SELECT count(*) FROM source_corpus) AS share
FROM source_corpus
GROUP BY label
