latest_feedback AS (
    SELECT *, count(*) OVER (PARTITION BY message_id) AS reports
    FROM label_feedback
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY reported_at DESC, feedback_id DESC) = 1
)
