-- w is the model after iteration i.
WITH RECURSIVE descent(i, w) AS (
    SELECT 0, list_resize([]::DOUBLE[], 17, 0)
    UNION ALL
    SELECT i + 1, list(weight - (0.01 * weight + gradient) / sqrt(i + 1) ORDER BY k)
    FROM (
        SELECT i, k, any_value(w[k]) AS weight, avg(slope * x[k]) AS gradient
        FROM (
            SELECT *, 1 / (1 + exp(-list_dot_product(w, x))) - label AS slope, unnest(range(1, 18)) AS k
            FROM sound_points, descent
            WHERE label IN (0, 1) AND i < 10
        )
        GROUP BY i, k
    )
    GROUP BY i
)
SELECT unnest(range(17))::INTEGER AS feature_index, unnest(w) AS weight
FROM descent
WHERE i = 10
