SELECT
    model_id,
    feature_index,
    sum((m - response) * x[feature_index + 1]) AS gradient_sum,
    sum(pow(m - response, 2) / 2) AS loss_sum,
    count(*) AS examples
FROM (SELECT *, unnest(range(17))::INTEGER AS feature_index FROM point_margins)
WHERE model_kind IN ('linear', 'lasso', 'ridge') AND isfinite(response)
GROUP BY model_id, feature_index
