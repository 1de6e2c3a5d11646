WITH stored AS (SELECT shard_id, count(*) AS size FROM dense_points GROUP BY shard_id),
usable AS (SELECT shard_id, count(*) AS size FROM sound_points WHERE label IN (0, 1) GROUP BY shard_id)
SELECT
    shard_id,
    shard_name,
    coalesce(stored.size, 0) AS stored_rows,
    coalesce(usable.size, 0) AS examples,
    ceil(examples / 20)::BIGINT AS tiny_batches,
    examples / avg(usable.size) OVER () AS load_ratio,
    coalesce(sum(usable.size) OVER (), 0) * 0.1::DOUBLE AS round_batch,
    avg(usable.size) OVER () * 0.1 AS shard_batch
FROM shard_catalog
FULL JOIN stored USING (shard_id)
LEFT JOIN usable USING (shard_id)
