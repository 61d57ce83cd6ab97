WITH ${inbox},
periods AS (SELECT unnest([false, true]) AS period),
dated AS (SELECT day >= DATE '2025-02-03' AS period, text FROM inbox WHERE text IS NOT NULL),
${token_shares}
SELECT
    bucket, p.bucket_tokens AS baseline_tokens, q.bucket_tokens AS current_tokens,
    p.share AS baseline_share, q.share AS current_share,
    (q.share - p.share) * ln(q.share / p.share) AS drift
FROM shares p JOIN shares q USING (bucket)
WHERE q.period AND NOT p.period
