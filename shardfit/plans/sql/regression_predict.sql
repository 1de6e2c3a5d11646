SELECT request_id, model_id, m AS prediction
FROM scored_requests
WHERE status = 'ok' AND model_kind IN ('linear', 'lasso', 'ridge')
