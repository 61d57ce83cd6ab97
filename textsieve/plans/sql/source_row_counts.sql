WITH ${sources},
counts AS (
    SELECT source, (SELECT count(*) FROM source_rows r WHERE r.source = n.source) AS n_rows
    FROM source_names n
    UNION ALL SELECT 'total', count(*) FROM source_rows
)
SELECT source, n_rows, n_rows / nullif((SELECT count(*) FROM source_rows), 0) AS share FROM counts
