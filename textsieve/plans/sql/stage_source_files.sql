SELECT
    file_id, source,
    CASE
        WHEN file_name IS NULL THEN 'unknown_source'
        WHEN content IS NULL THEN 'failed'
        ELSE 'staged'
    END AS status,
    CASE WHEN status = 'staged' THEN strlen(content) END AS n_bytes,
    CASE WHEN status = 'staged' THEN md5(content) END AS content_md5
FROM source_files LEFT JOIN source_manifest USING (source)
