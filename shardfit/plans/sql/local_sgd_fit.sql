-- v is a shard's model after t local steps in all. Every third step ends an iteration and averages the models.
WITH RECURSIVE examples AS (SELECT shard_id, label, x FROM sound_points WHERE label IN (0, 1)),
descent(t, shard_id, v) AS (
    SELECT DISTINCT 0, shard_id, list_resize([]::DOUBLE[], 17, 0) FROM examples
    UNION ALL
    SELECT t + 1, shard_id, list(if(t % 3 = 2, averaged, stepped) ORDER BY k)
    FROM (
        SELECT
            *,
            weight - (0.01 * weight + gradient) / sqrt(t // 3 + 10 + t % 3 + 1) AS stepped,
            avg(stepped) OVER (PARTITION BY k) AS averaged
        FROM (
            SELECT t, shard_id, k, any_value(v[k]) AS weight, sum(slope * x[k]) / avg(count(*)) OVER () AS gradient
            FROM (
                SELECT *, 1 / (1 + exp(-list_dot_product(v, x))) - label AS slope, unnest(range(1, 18)) AS k
                FROM examples JOIN descent USING (shard_id)
                WHERE t < 30
            )
            GROUP BY t, shard_id, k
        )
    )
    GROUP BY t, shard_id
)
SELECT unnest(range(17))::INTEGER AS feature_index, unnest(v) AS weight
FROM (SELECT any_value(v) AS v FROM descent WHERE t = 30)
