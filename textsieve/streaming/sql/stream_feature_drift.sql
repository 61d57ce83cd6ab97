WITH ${sources},
${inbox},
dated AS (
    SELECT day::VARCHAR AS period, text FROM inbox WHERE text IS NOT NULL
    UNION ALL SELECT 'baseline', text FROM source_corpus
),
periods AS (SELECT period, count(*) AS messages FROM dated GROUP BY period),
${token_shares}
SELECT
    period::DATE AS day, messages, tokens, sum((share - p) * ln(share / p)) AS psi
FROM shares
JOIN periods USING (period)
JOIN (SELECT bucket, share AS p FROM shares WHERE period = 'baseline') USING (bucket)
WHERE period <> 'baseline'
GROUP BY period, messages, tokens
