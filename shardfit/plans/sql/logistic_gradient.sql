SELECT
    model_id,
    feature_index,
    sum((1 / (1 + exp(-m)) - label) * x[feature_index + 1]) AS gradient_sum,
    sum(if(m > 700, m, ln(1 + exp(m))) - label * m) AS loss_sum,
    count(*) AS examples
FROM (SELECT *, unnest(range(17))::INTEGER AS feature_index FROM point_margins)
WHERE model_kind = 'logistic' AND label IN (0, 1)
GROUP BY model_id, feature_index
