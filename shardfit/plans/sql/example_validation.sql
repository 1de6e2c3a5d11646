SELECT row_id, shard_id, reason, count(*) AS copies
FROM (
    SELECT
        *,
        CASE
            WHEN label IS NULL THEN 'missing_label'
            WHEN label NOT IN (0, 1) THEN 'bad_label'
            WHEN features IS NULL THEN 'missing_features'
            WHEN len(features) <> 16 THEN 'wrong_length'
            WHEN len(list_filter(features, lambda v: isfinite(v))) <> 16 THEN 'bad_value'
        END AS reason
    FROM dense_points
)
WHERE reason IS NOT NULL
GROUP BY row_id, shard_id, reason
