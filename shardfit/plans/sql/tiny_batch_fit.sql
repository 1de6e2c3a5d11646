-- The L2 step is linear in the gradient, so the mean of the batch models is the model of the mean batch gradient.
WITH RECURSIVE batched AS (
    SELECT shard_id, label, x, (row_number() OVER (PARTITION BY shard_id ORDER BY row_id) - 1) // 20 AS batch_no
    FROM sound_points
    WHERE label IN (0, 1)
),
examples AS (
    SELECT
        label,
        x,
        1 / count(*) OVER (PARTITION BY shard_id, batch_no)
            / (max(batch_no) OVER (PARTITION BY shard_id) + 1)
            / count(DISTINCT shard_id) OVER () AS share
    FROM batched
),
descent(i, w) AS (
    SELECT 0, list_resize([]::DOUBLE[], 17, 0)
    UNION ALL
    SELECT i + 1, list(pow(decay, 3) * weight - (1 + decay + decay * decay) * rate * gradient ORDER BY k)
    FROM (
        SELECT
            i,
            k,
            1 / sqrt(10 * (i + 1)) AS rate,
            1 - 0.01 * rate AS decay,
            any_value(w[k]) AS weight,
            sum(share * slope * x[k]) AS gradient
        FROM (
            SELECT *, 1 / (1 + exp(-list_dot_product(w, x))) - label AS slope, unnest(range(1, 18)) AS k
            FROM examples, descent
            WHERE i < 10
        )
        GROUP BY i, k
    )
    GROUP BY i
)
SELECT unnest(range(17))::INTEGER AS feature_index, unnest(w) AS weight
FROM descent
WHERE i = 10
