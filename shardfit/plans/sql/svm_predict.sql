SELECT request_id, model_id, m AS margin, (m > 0)::DOUBLE AS prediction
FROM scored_requests
WHERE status = 'ok' AND model_kind = 'svm'
