WITH ${sources}
SELECT source, text, label FROM source_rows
