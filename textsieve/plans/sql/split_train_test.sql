WITH ${sources}
SELECT text, label, CASE WHEN ${is_training} THEN 'train' ELSE 'test' END AS side FROM source_corpus
