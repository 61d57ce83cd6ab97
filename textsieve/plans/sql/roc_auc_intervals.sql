WITH ${calls},
placed AS (
    -- A call's midrank among all, less that in its own class, counts the other class below it.
    SELECT
        model_version, label,
        (
            rank() OVER (PARTITION BY model_version ORDER BY spam_probability)
            - rank() OVER (PARTITION BY model_version, label ORDER BY spam_probability)
            + count(*) OVER (PARTITION BY model_version, spam_probability) / 2
            - count(*) OVER (PARTITION BY model_version, label, spam_probability) / 2
        ) / nullif(
            count(*) OVER (PARTITION BY model_version)
            - count(*) OVER (PARTITION BY model_version, label), 0
        ) AS share_below
    FROM scored_calls
),
estimates AS (
    SELECT
        model_version, count(*) FILTER (label = 1) AS n_spam, count(*) FILTER (label = 0) AS n_ham,
        avg(share_below) FILTER (label = 1) AS auc,
        sqrt(
            var_samp(share_below) FILTER (label = 1) / n_spam
            + var_samp(share_below) FILTER (label = 0) / n_ham
        ) AS standard_error
    FROM placed
    GROUP BY model_version
)
SELECT
    *,
    CASE WHEN standard_error IS NOT NULL THEN greatest(auc - 1.96 * standard_error, 0) END AS auc_low,
    CASE WHEN standard_error IS NOT NULL THEN least(auc + 1.96 * standard_error, 1) END AS auc_high
FROM estimates
