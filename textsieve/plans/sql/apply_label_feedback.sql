WITH ${inbox},
${latest_feedback}
SELECT message_id, raw_text AS text, (label = 'spam')::INT AS label, feedback_id, reported_at, reports
FROM inbox JOIN latest_feedback USING (message_id)
WHERE label IN ('spam', 'ham')
