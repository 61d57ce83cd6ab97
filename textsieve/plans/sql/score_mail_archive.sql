WITH ${sources},
unseen AS (
    SELECT split_part(file_path, '/', 1) AS mailbox, ${normalized_text} AS text
    FROM (SELECT file_path, coalesce(message, '') AS text FROM mail_archive)
),
${source_model}
SELECT
    mailbox, count(*) AS messages, count(*) FILTER (prediction = 1) AS flagged,
    avg(prediction) AS spam_share
FROM unseen JOIN scores USING (text)
GROUP BY mailbox
