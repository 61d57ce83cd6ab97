WITH ${calls}
SELECT day, model_version, ${cells}, ${accuracy} AS accuracy
FROM judged_calls
GROUP BY day, model_version
