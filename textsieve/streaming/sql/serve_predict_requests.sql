WITH ${sources},
requests AS (
    SELECT DISTINCT
        request_id,
        CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body, '$.text') = 'VARCHAR' THEN json_extract_string(body, '$.text') END
        END AS text
    FROM predict_requests
),
unseen AS (SELECT request_id, ${normalized_text} AS text FROM requests),
${source_model}
SELECT request_id, text IS NOT NULL AS valid, prediction, spam_probability
FROM unseen LEFT JOIN scores USING (text)
