WITH ${calls}
SELECT DISTINCT
    spam_probability AS threshold,
    (sum(label) OVER flagged)::BIGINT AS tp,
    (sum(1 - label) OVER flagged)::BIGINT AS fp,
    tp / nullif(sum(label) OVER (), 0) AS tpr,
    fp / nullif(sum(1 - label) OVER (), 0) AS fpr,
    tp / (tp + fp) AS spam_precision
FROM scored_calls
WINDOW flagged AS (ORDER BY spam_probability DESC)
