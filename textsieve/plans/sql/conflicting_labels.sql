WITH ${sources},
${contributions}
SELECT
    text, count(*) FILTER (label = 0) AS ham_rows, count(*) FILTER (label = 1) AS spam_rows,
    list_sort(list(DISTINCT source)) AS sources
FROM (
    SELECT source, text, label FROM clean_sources
    UNION ALL SELECT 'contributions', text, label FROM clean_contributions
)
GROUP BY text
HAVING ham_rows > 0 AND spam_rows > 0
