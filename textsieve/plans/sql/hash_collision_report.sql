WITH ${sources},
texts AS (FROM source_corpus),
${hashed_tokens},
terms AS (SELECT bucket, token, sum(uses) AS uses FROM hashed_tokens WHERE token <> '' GROUP BY ALL)
SELECT
    bucket, count(*) AS n_terms, sum(uses)::BIGINT AS occurrences,
    first(token ORDER BY uses DESC, token) AS top_term, max(uses) / sum(uses) AS top_share
FROM terms
GROUP BY bucket
