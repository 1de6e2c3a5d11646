SELECT *, place // 20 AS batch_no, (count(*) OVER (PARTITION BY shard_id, place // 20))::INTEGER AS batch_size
FROM (
    SELECT shard_id, row_number() OVER (PARTITION BY shard_id ORDER BY row_id) - 1 AS place, row_id
    FROM sound_points
    WHERE label IN (0, 1)
)
