-- From models(model, width, smoothing), training(model, text, label) and scoring(model, text):
-- each model's priors and weights, and its scores for those texts.
texts AS (SELECT text FROM training UNION SELECT text FROM scoring),
${hashed_tokens},
term_counts AS (
    SELECT text_id, width, ((hash % width + width) % width)::INT AS bucket, sum(uses)::BIGINT AS tf
    FROM hashed_tokens, (SELECT DISTINCT width FROM models)
    GROUP BY ALL
),
priors AS (
    SELECT
        model, width, smoothing, count(label) AS train_rows,
        ln((count(*) FILTER (label = 0) + smoothing) / (count(label) + 2 * smoothing)) AS ham_prior,
        ln((count(*) FILTER (label = 1) + smoothing) / (count(label) + 2 * smoothing)) AS spam_prior
    FROM models LEFT JOIN training USING (model)
    GROUP BY model, width, smoothing
),
used_buckets AS (
    SELECT
        model, bucket, count(*) AS df,
        sum(tf) FILTER (label = 0) AS ham_tf, sum(tf) FILTER (label = 1) AS spam_tf
    FROM (SELECT model, width, label, md5(text) AS text_id FROM training JOIN models USING (model))
    JOIN term_counts USING (text_id, width)
    GROUP BY ALL
),
feature_sums AS (
    SELECT
        model, bucket, smoothing, coalesce(df, 0) AS df,
        ln((train_rows + 1) / (coalesce(df, 0) + 1)) AS idf,
        coalesce(ham_tf, 0) * idf + smoothing AS ham_sum,
        coalesce(spam_tf, 0) * idf + smoothing AS spam_sum
    FROM (SELECT *, unnest(range(width))::INT AS bucket FROM priors)
    LEFT JOIN used_buckets USING (model, bucket)
),
weights AS (
    SELECT
        model, bucket, df, idf,
        ln(ham_sum / sum(ham_sum) OVER (PARTITION BY model)) AS ham_weight,
        ln(spam_sum / sum(spam_sum) OVER (PARTITION BY model)) AS spam_weight
    FROM feature_sums
),
scored_texts AS (SELECT DISTINCT model, text, md5(text) AS text_id FROM scoring),
evidence AS (
    SELECT
        model, text_id,
        sum(tf * idf * ham_weight) AS ham_evidence, sum(tf * idf * spam_weight) AS spam_evidence
    FROM (SELECT model, width, text_id FROM scored_texts JOIN models USING (model))
    JOIN term_counts USING (text_id, width)
    JOIN weights USING (model, bucket)
    GROUP BY ALL
),
scores AS (
    SELECT
        model, text,
        ham_prior + coalesce(ham_evidence, 0) AS ham_score,
        spam_prior + coalesce(spam_evidence, 0) AS spam_score,
        spam_score - ham_score AS margin,
        (margin > 0)::INT AS prediction,
        1 / (1 + exp(least(-margin, 700))) AS spam_probability
    FROM scored_texts JOIN priors USING (model) LEFT JOIN evidence USING (model, text_id)
)
