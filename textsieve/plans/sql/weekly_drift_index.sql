WITH ${inbox},
dated AS (SELECT week_start AS period, text FROM inbox WHERE text IS NOT NULL),
periods AS (SELECT period, count(*) AS messages FROM dated GROUP BY period),
${token_shares}
SELECT
    q.period AS week_start, messages, q.tokens, sum((q.share - p.share) * ln(q.share / p.share)) AS psi
FROM shares q
JOIN periods USING (period)
LEFT JOIN shares p ON p.bucket = q.bucket AND p.period = q.period - 7
GROUP BY ALL
