WITH ${calls},
baseline AS (FROM probable_calls WHERE day < DATE '2025-01-20'),
shares AS (
    SELECT
        day, count(*) AS n, avg(spam_probability) AS mean_probability,
        (count(*) FILTER (bin = tenth) + 1) / (count(*) + 10) AS q,
        (SELECT (count(*) FILTER (bin = tenth) + 1) / (count(*) + 10) FROM baseline) AS p
    FROM probable_calls, range(10) AS bins(tenth)
    WHERE day >= DATE '2025-01-20'
    GROUP BY day, tenth
)
SELECT day, n, min(mean_probability) AS mean_probability, sum((q - p) * ln(q / p)) AS psi
FROM shares
GROUP BY day, n
