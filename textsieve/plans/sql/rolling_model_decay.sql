WITH ${calls},
days AS (
    SELECT DISTINCT model_version, day AS last_day, min(day) OVER (PARTITION BY model_version) AS first_day
    FROM judged_calls
)
SELECT
    model_version, last_day AS day, (last_day - first_day)::INT AS age_days,
    count(*) FILTER (recent) AS n_7d,
    ${accuracy} FILTER (recent) AS accuracy_7d,
    coalesce(avg(prediction) FILTER (recent AND label = 1), 0) AS recall_7d,
    coalesce(avg(prediction) FILTER (early AND label = 1), 0) AS first_week_recall
FROM (
    SELECT * EXCLUDE (day), last_day - day BETWEEN 0 AND 6 AS recent, day - first_day < 7 AS early
    FROM days JOIN judged_calls USING (model_version)
)
GROUP BY model_version, last_day, first_day
