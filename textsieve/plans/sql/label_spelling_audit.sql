WITH ${sources}
SELECT
    source, label AS raw_label, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY source) AS share,
    ${label_class} AS label,
    ${is_recognised} AS recognised
FROM (
    SELECT source, label, count(*) AS n_rows
    FROM (FROM source_rows UNION ALL SELECT 'contributions', text, label FROM contributions)
    GROUP BY ALL
)
