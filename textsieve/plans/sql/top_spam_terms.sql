WITH ${source_holdout},
terms AS (
    SELECT token AS term, bucket, count(*) AS n_texts
    FROM hashed_tokens
    WHERE token <> '' AND text_id IN (SELECT md5(text) FROM training)
    GROUP BY ALL
)
SELECT
    term, row_number() OVER (ORDER BY round(spam_weight - ham_weight, 6) DESC, term)::INT AS rank,
    n_texts, spam_weight - ham_weight AS log_ratio
FROM terms JOIN weights USING (bucket)
WHERE n_texts >= 3
QUALIFY rank <= 50
