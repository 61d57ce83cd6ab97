WITH ${source_holdout}
SELECT source, ${cells}, ${accuracy} AS accuracy
FROM source_names
LEFT JOIN (SELECT DISTINCT source, text FROM clean_sources) USING (source)
LEFT JOIN holdout USING (text)
GROUP BY source
