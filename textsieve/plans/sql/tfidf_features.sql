WITH ${sources},
${contributions},
unseen AS (SELECT contribution_id, text, md5(text) AS text_id FROM normalized_contributions),
${source_model}
SELECT contribution_id, bucket, tf * idf AS weight
FROM unseen JOIN term_counts USING (text_id) JOIN weights USING (bucket)
