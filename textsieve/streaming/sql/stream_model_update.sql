WITH ${contributions},
corpus AS (SELECT text, max(label) AS label FROM clean_contributions GROUP BY text),
${holdout}
SELECT * EXCLUDE (idf) FROM (${parameters})
