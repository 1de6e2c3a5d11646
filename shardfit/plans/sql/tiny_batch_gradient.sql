WITH batched AS (
    SELECT *, (row_number() OVER (PARTITION BY model_id, shard_id ORDER BY row_id) - 1) // 20 AS batch_no
    FROM point_margins
    WHERE model_kind = 'linear' AND isfinite(response)
)
SELECT
    model_id,
    shard_id,
    batch_no,
    feature_index,
    avg((m - response) * x[feature_index + 1]) AS gradient,
    avg(pow(m - response, 2) / 2) AS loss,
    count(*)::INTEGER AS batch_size
FROM (SELECT *, unnest(range(17))::INTEGER AS feature_index FROM batched)
GROUP BY model_id, shard_id, batch_no, feature_index
