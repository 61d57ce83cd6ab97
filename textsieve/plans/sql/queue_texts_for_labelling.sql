WITH ${sources},
${inbox},
${latest_feedback},
unseen AS (
    SELECT text, min(message_id) AS message_id, count(*) AS messages
    FROM messages LEFT JOIN latest_feedback USING (message_id)
    WHERE length(text) > 10 AND text NOT IN (SELECT text FROM source_corpus)
    GROUP BY text
    HAVING count(*) FILTER (label IN ('spam', 'ham')) = 0
),
${source_model},
doubts AS (
    SELECT *, messages / (1 + exp(least(abs(margin), 700))) AS expected_errors
    FROM unseen JOIN scores USING (text)
)
SELECT
    row_number() OVER (ORDER BY round(expected_errors, 6) DESC, text)::INT AS rank,
    message_id, text, messages, prediction, expected_errors
FROM doubts
QUALIFY rank <= 100
