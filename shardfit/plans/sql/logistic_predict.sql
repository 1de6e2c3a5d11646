SELECT request_id, model_id, 1 / (1 + exp(-m)) AS probability, (probability > 0.5)::DOUBLE AS prediction
FROM scored_requests
WHERE status = 'ok' AND model_kind = 'logistic'
