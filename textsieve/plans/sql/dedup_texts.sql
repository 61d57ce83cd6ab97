WITH ${contributions}
SELECT text, min(contribution_id) AS contribution_id, max(label) AS label, count(*) AS copies
FROM normalized_contributions
WHERE text IS NOT NULL
GROUP BY text
