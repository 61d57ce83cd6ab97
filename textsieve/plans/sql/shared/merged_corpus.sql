${sources},
${contributions},
merged_corpus AS (
    SELECT text, max(label) AS label
    FROM (FROM source_corpus UNION ALL SELECT text, label FROM clean_contributions)
    GROUP BY text
)
