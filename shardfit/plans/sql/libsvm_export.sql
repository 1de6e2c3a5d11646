SELECT shard_id, row_number() OVER (PARTITION BY shard_id ORDER BY row_id) AS line_number, label, indices, vals
FROM sparse_points
WHERE isfinite(label)
    AND len(vals) = len(indices)
    AND len(list_filter(vals, lambda v: isfinite(v))) = len(vals)
    AND len(list_filter(indices, lambda i, k: i < 1048576 AND i > if(k = 1, -1, indices[k - 1]))) = len(indices)
