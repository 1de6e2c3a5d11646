SELECT
    model_id,
    shard_id,
    feature_index,
    sum((m - response) * x[feature_index + 1]) / avg(count(*)) OVER () AS gradient,
    sum(pow(m - response, 2) / 2) / avg(count(*)) OVER () AS loss,
    count(*) AS examples
FROM (SELECT *, unnest(range(17))::INTEGER AS feature_index FROM point_margins)
WHERE model_kind = 'ridge' AND isfinite(response)
GROUP BY model_id, shard_id, feature_index
