-- From unseen(text): the scores of the labelled sources' model.
corpus AS (FROM source_corpus),
${one_model}
