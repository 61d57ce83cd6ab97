${sources},
corpus AS (FROM source_corpus),
${holdout}
