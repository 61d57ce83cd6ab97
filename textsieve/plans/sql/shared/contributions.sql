normalized_contributions AS (
    SELECT
        contribution_id, dataset_id, submitted_at, label AS raw_label,
        date_trunc('week', timezone('UTC', submitted_at))::DATE AS week_start,
        ${is_recognised} AS recognised,
        ${label_class} AS label,
        ${normalized_text} AS text
    FROM contributions
),
clean_contributions AS (SELECT * FROM normalized_contributions WHERE length(text) > 10)
