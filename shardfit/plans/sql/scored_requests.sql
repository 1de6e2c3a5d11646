-- Every request with its status and, if that is ok, its margin m.
SELECT
    request_id,
    r.model_id,
    model_kind,
    CASE
        WHEN weights IS NULL THEN 'no_model'
        WHEN len(features) = 16 AND len(list_filter(features, lambda v: isfinite(v))) = 16 THEN 'ok'
        ELSE 'bad_features'
    END AS status,
    CASE
        WHEN status = 'ok' THEN weights[1] + list_sum(list_transform(features, lambda v, k: v * weights[k + 1]))
    END AS m
FROM scoring_requests AS r
LEFT JOIN sound_models AS s
    ON r.model_id = s.model_id AND model_kind IN ('logistic', 'svm', 'linear', 'lasso', 'ridge')
