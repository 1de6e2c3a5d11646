-- Stored models with exactly 17 finite weights.
SELECT *
FROM stored_models
WHERE len(weights) = 17 AND len(list_filter(weights, lambda v: isfinite(v))) = 17
