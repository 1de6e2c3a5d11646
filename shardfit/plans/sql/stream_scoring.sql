SELECT DISTINCT
    request_id, model_id, status, m AS margin, if(model_kind IN ('logistic', 'svm'), (m > 0)::DOUBLE, m) AS prediction
FROM scored_requests
