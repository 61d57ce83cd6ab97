csv_records AS (
    SELECT file_id, source, list_transform(
        regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+'),
        lambda record: list_transform(
            regexp_extract_all(',' || record, ',((?:"[^"]*")+|[^,]*)', 1),
            lambda field: nullif(
                CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, ''
            )
        )
    ) AS records
    FROM source_files
),
csv_files AS (
    SELECT
        file_id, source, records[1] AS header, records[2:] AS data_records,
        list_position(header, text_column) AS text_position,
        list_position(header, coalesce(label_column, 'label')) AS label_position,
        CASE
            WHEN text_column IS NULL THEN 'unknown_source'
            WHEN header IS NULL THEN 'unreadable'
            WHEN text_position IS NULL OR label_position IS NULL THEN 'missing_columns'
            ELSE 'loaded'
        END AS status
    FROM csv_records LEFT JOIN source_manifest USING (source)
),
csv_rows AS (
    SELECT file_id, source, record[text_position] AS text, record[label_position] AS label
    FROM (SELECT *, unnest(data_records) AS record FROM csv_files WHERE status = 'loaded')
)
