-- Each shard's mean of the sound batch models that it reported, retries counting once.
SELECT
    run_id, iteration, shard_id, feature_index,
    avg(weight) AS weight, avg(loss) AS loss, avg(penalty) AS penalty, count(*) AS batches
FROM (
    SELECT *, unnest(range(17))::INTEGER AS feature_index, unnest(weights) AS weight
    FROM (SELECT DISTINCT ON (batch_id) * FROM local_models)
    WHERE len(weights) = 17 AND len(list_filter(weights, lambda v: isfinite(v))) = 17
        AND isfinite(loss) AND isfinite(penalty)
)
GROUP BY run_id, iteration, shard_id, feature_index
