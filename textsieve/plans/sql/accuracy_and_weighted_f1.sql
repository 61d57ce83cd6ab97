WITH ${calls}
SELECT model_version, n, accuracy, ${weighted_f1} AS weighted_f1
FROM (
    SELECT model_version, count(*) AS n, ${accuracy} AS accuracy, ${cells}
    FROM judged_calls
    GROUP BY model_version
)
