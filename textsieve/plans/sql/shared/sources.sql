source_names AS (
    SELECT unnest(['opinion_reviews', 'sms_messages', 'tagged_mails', 'mail_bodies']) AS source
),
source_rows AS (
    SELECT 'opinion_reviews' AS source, text, deceptive AS label FROM opinion_reviews
    UNION ALL SELECT 'sms_messages', v2, v1 FROM sms_messages
    UNION ALL SELECT 'tagged_mails', text, label_num FROM tagged_mails
    UNION ALL SELECT 'mail_bodies', body, label FROM mail_bodies
),
normalized_sources AS (
    SELECT source, label AS raw_label, ${label_class} AS label, ${normalized_text} AS text
    FROM source_rows
),
clean_sources AS (SELECT * FROM normalized_sources WHERE length(text) > 10),
source_corpus AS (SELECT text, max(label) AS label FROM clean_sources GROUP BY text)
