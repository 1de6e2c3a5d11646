SELECT run_id, iteration, shard_id, feature_index, weight, loss, penalty, batches
FROM shard_models
