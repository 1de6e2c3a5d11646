SELECT row_id, label, x AS features
FROM sound_points
WHERE label IN (0, 1)
