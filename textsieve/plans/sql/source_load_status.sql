WITH ${csv_files}
SELECT
    file_id, source, status,
    CASE WHEN status = 'missing_columns' THEN concat_ws(
        ',',
        CASE WHEN text_position IS NULL THEN 'text' END,
        CASE WHEN label_position IS NULL THEN 'label' END
    ) END AS missing,
    CASE WHEN status = 'loaded' THEN len(data_records) ELSE 0 END AS records
FROM csv_files
