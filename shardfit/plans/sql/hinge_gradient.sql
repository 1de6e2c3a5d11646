SELECT
    model_id,
    feature_index,
    sum(if((2 * label - 1) * m < 1, 1 - 2 * label, 0) * x[feature_index + 1]) AS gradient_sum,
    sum(greatest(0, 1 - (2 * label - 1) * m)) AS loss_sum,
    count(*) AS examples
FROM (SELECT *, unnest(range(17))::INTEGER AS feature_index FROM point_margins)
WHERE model_kind = 'svm' AND label IN (0, 1)
GROUP BY model_id, feature_index
