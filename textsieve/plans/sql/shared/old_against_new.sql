-- From source_corpus and merged_corpus: both models' outcomes on the latter's held-out texts.
unseen AS (FROM merged_corpus WHERE NOT ${is_training}),
${two_models},
old_against_new AS (
    SELECT
        model AS model_version,
        [(SELECT count(*) FROM source_corpus), (SELECT count(*) FROM merged_corpus)][model]
            AS corpus_rows,
        train_rows,
        ${cells}
    FROM priors LEFT JOIN (FROM unseen JOIN scores USING (text)) USING (model)
    GROUP BY model, train_rows
)
