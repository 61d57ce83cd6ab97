WITH ${sources},
${contributions},
unseen AS (SELECT dataset_id, text, max(label) AS label FROM clean_contributions GROUP BY ALL),
${source_model}
SELECT dataset_id, ${cells}, ${accuracy} AS agreement
FROM (SELECT DISTINCT dataset_id FROM contributions)
LEFT JOIN (FROM unseen JOIN scores USING (text)) USING (dataset_id)
GROUP BY dataset_id
