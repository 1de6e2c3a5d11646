-- The entries of the sound sparse points, each with its row's margin m. An empty vector has one null entry.
SELECT *, coalesce(sum(val * weight) OVER (PARTITION BY row_id), 0) AS m
FROM (
    SELECT row_id, label, unnest(if(len(indices) = 0, [NULL], indices)) AS feature_index, unnest(vals) AS val
    FROM sparse_points
    WHERE len(vals) = len(indices)
        AND len(list_filter(vals, lambda v: isfinite(v))) = len(vals)
        AND len(list_filter(indices, lambda i, k: i < 1048576 AND i > if(k = 1, -1, indices[k - 1]))) = len(indices)
)
LEFT JOIN (SELECT * FROM sparse_weights WHERE isfinite(weight)) USING (feature_index)
