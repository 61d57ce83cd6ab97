SELECT call_id, called_at, prediction, label FROM prediction_log WHERE label IN (0, 1)
