WITH ${csv_files}
SELECT
    file_id, position, coalesce(header[position + 1], '_c' || position) AS column_name,
    record[position + 1] AS value
FROM (
    SELECT *, unnest(range(len(header)))::INT AS position
    FROM (SELECT file_id, header, unnest(data_records) AS record FROM csv_files)
)
