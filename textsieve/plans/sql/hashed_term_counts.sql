WITH ${contributions},
texts AS (SELECT contribution_id, text, md5(text) AS text_id FROM normalized_contributions),
${hashed_tokens}
SELECT contribution_id, bucket, sum(uses)::BIGINT AS tf
FROM texts JOIN hashed_tokens USING (text_id)
GROUP BY ALL
