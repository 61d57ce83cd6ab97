WITH ${calls}
SELECT label, prediction, count(*) AS n FROM judged_calls GROUP BY ALL ORDER BY label, prediction
