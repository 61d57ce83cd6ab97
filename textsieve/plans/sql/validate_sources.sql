WITH ${sources},
conflicts AS (SELECT source FROM clean_sources GROUP BY source, text HAVING count(DISTINCT label) = 2)
SELECT
    source,
    count(label) AS n_rows,
    count(label) FILTER (text IS NULL) AS null_texts,
    count(*) FILTER (length(text) <= 10) AS short_texts,
    count(label) FILTER (raw_label IS NULL) AS null_labels,
    count(*) FILTER (raw_label NOT IN ('spam', 'ham', '1', '0')) AS unrecognised_labels,
    count(*) FILTER (length(text) > 10) - count(DISTINCT text) FILTER (length(text) > 10)
        AS duplicate_rows,
    (SELECT count(*) FROM conflicts c WHERE c.source = n.source) AS conflicting_texts
FROM source_names n LEFT JOIN normalized_sources USING (source)
GROUP BY source
