WITH ${csv_files}
SELECT
    source,
    count(*) FILTER (status = 'loaded') AS files_loaded,
    count(*) FILTER (status <> 'loaded') AS files_skipped,
    (SELECT count(*) FROM csv_rows r WHERE r.source = f.source) AS records,
    (SELECT count(*) FROM csv_rows r WHERE r.source = f.source AND text IS NULL) AS null_texts
FROM csv_files f
GROUP BY source
