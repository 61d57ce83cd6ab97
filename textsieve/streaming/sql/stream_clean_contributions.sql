WITH ${contributions}
SELECT
    text, max(label) AS label, count(*) AS copies,
    min(submitted_at) AS first_seen, max(submitted_at) AS last_seen
FROM clean_contributions
GROUP BY text
