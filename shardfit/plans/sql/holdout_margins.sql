-- The margin m of every sound held-out point under every sound model.
SELECT *, list_dot_product(weights, x) AS m
FROM (SELECT *, unnest((SELECT list(s) FROM sound_models AS s), max_depth := 2) FROM sound_holdout)
