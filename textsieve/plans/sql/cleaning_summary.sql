WITH ${sources}
SELECT
    count(*) AS rows_in,
    count(*) FILTER (text IS NULL) AS null_texts,
    count(*) FILTER (length(text) <= 10) AS short_texts,
    (SELECT count(*) - count(DISTINCT text) FROM clean_sources) AS duplicate_rows,
    (SELECT count(*) FROM source_corpus) AS rows_kept,
    count(*) - (SELECT count(*) FROM source_corpus) AS rows_removed
FROM normalized_sources
