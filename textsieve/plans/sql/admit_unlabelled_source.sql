WITH ${sources},
archive AS (SELECT ${normalized_text} AS text FROM (SELECT message AS text FROM mail_archive))
SELECT
    text, max(label) AS label,
    count(*) FILTER (archived) AS archive_copies, count(*) FILTER (NOT archived) AS other_copies
FROM (
    SELECT text, label, false AS archived FROM clean_sources
    UNION ALL SELECT text, 0, true FROM archive WHERE length(text) > 10
)
GROUP BY text
