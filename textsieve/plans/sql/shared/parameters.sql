SELECT
    label, bucket, idf,
    [ham_prior, spam_prior][label + 1] AS log_prior,
    [ham_weight, spam_weight][label + 1] AS log_likelihood
FROM weights JOIN priors USING (model), (VALUES (0), (1)) AS classes(label)
