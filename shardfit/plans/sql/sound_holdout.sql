-- Held-out points with exactly 16 finite features; x has the intercept's constant in front.
SELECT *, list_prepend(1::DOUBLE, features) AS x
FROM holdout_points
WHERE len(features) = 16 AND len(list_filter(features, lambda v: isfinite(v))) = 16
