SELECT run_id, iteration, feature_index, avg(weight) AS weight, avg(loss + penalty) AS objective, count(*) AS shard_count
FROM shard_models
GROUP BY run_id, iteration, feature_index
