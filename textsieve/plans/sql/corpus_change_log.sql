WITH ${all_copies},
histories AS (
    SELECT [
        NULL,
        max(label) FILTER (origin NOT IN ('contributions', 'inbox_messages')),
        max(label) FILTER (origin <> 'inbox_messages'),
        max(label),
        max(label) FILTER (NOT withdrawn),
        max(label) FILTER (NOT withdrawn)
    ] AS labels
    FROM copies
    GROUP BY text
),
changes AS (
    SELECT
        unnest(range(1, 6)) AS change,
        unnest(['sources', 'contributions', 'feedback', 'failed review', 'contributions']) AS name
)
SELECT
    change, name,
    count(labels[change + 1]) FILTER (labels[change] IS NULL) AS inserted,
    count(*) FILTER (labels[change] <> labels[change + 1]) AS relabelled,
    count(labels[change]) FILTER (labels[change + 1] IS NULL) AS deleted
FROM changes LEFT JOIN histories ON true
GROUP BY change, name
