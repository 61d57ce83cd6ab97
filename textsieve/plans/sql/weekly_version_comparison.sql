WITH ${merged_corpus},
${inbox},
${latest_feedback},
unseen AS (
    SELECT week_start, text, max((label = 'spam')::INT) AS label
    FROM messages JOIN latest_feedback USING (message_id)
    WHERE label IN ('spam', 'ham')
    GROUP BY ALL
),
${two_models},
judged AS (
    SELECT
        week_start, text,
        bool_or(model = 1 AND label = prediction) AS old_right,
        bool_or(model = 2 AND label = prediction) AS new_right
    FROM unseen JOIN scores USING (text)
    GROUP BY ALL
)
SELECT
    week_start, count(*) AS texts, count(*) FILTER (old_right AND new_right) AS both_right,
    count(*) FILTER (old_right AND NOT new_right) AS only_old_right,
    count(*) FILTER (new_right AND NOT old_right) AS only_new_right,
    (only_new_right - only_old_right) / sqrt(greatest(only_new_right + only_old_right, 1)) AS z_score,
    CASE WHEN z_score > 1.96 THEN 'new' WHEN z_score < -1.96 THEN 'old' END AS better
FROM judged
GROUP BY week_start
