WITH ${calls}
SELECT
    model_version, class AS label,
    count(*) FILTER (label = class AND prediction = 0) AS predicted_ham,
    count(*) FILTER (label = class AND prediction = 1) AS predicted_spam
FROM judged_calls, (VALUES (0), (1)) AS classes(class)
GROUP BY model_version, class
