WITH ${sources}
SELECT text, label FROM source_corpus
