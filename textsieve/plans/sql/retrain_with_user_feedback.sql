WITH ${sources},
${inbox},
${latest_feedback},
confirmed AS (
    SELECT text, (label = 'spam')::INT AS label
    FROM messages JOIN latest_feedback USING (message_id)
    WHERE label IN ('spam', 'ham') AND length(text) > 10
),
merged_corpus AS (
    SELECT text, max(label) AS label FROM (FROM source_corpus UNION ALL FROM confirmed) GROUP BY text
),
${old_against_new}
SELECT * FROM old_against_new
