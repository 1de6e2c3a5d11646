SELECT
    feature_index::INTEGER AS feature_index,
    sum((1 / (1 + exp(-m)) - label) * val) AS gradient_sum,
    count(*) AS examples
FROM sparse_entries
WHERE label IN (0, 1) AND feature_index IS NOT NULL
GROUP BY feature_index
