WITH ${csv_files}
SELECT file_id, source, text, label FROM csv_rows
