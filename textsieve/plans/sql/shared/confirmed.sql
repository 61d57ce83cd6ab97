${inbox},
${latest_feedback},
confirmed AS (
    SELECT text, (label = 'spam')::INT AS label
    FROM messages JOIN latest_feedback USING (message_id)
    WHERE label IN ('spam', 'ham')
)
