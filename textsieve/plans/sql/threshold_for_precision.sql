WITH ${calls},
cut_offs AS (
    SELECT
        model_version, spam_probability AS threshold,
        (sum(label) OVER flagged)::BIGINT AS tp,
        (sum(1 - label) OVER flagged)::BIGINT AS fp,
        tp / nullif(sum(label) OVER (PARTITION BY model_version), 0) AS spam_recall
    FROM scored_calls
    WHERE model_version IS NOT NULL
    WINDOW flagged AS (PARTITION BY model_version ORDER BY spam_probability DESC)
)
SELECT model_version, threshold, tp, fp, spam_recall
FROM (SELECT DISTINCT model_version FROM cut_offs)
LEFT JOIN (FROM cut_offs WHERE tp >= 19 * fp AND tp > 0) USING (model_version)
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY threshold) = 1
