SELECT *
FROM (
    SELECT
        reading_id,
        power_kw AS label,
        [temp_c::DOUBLE, pressure_kpa, speed_rpm::DOUBLE, age_hours::DOUBLE, load_pct::DOUBLE] AS features
    FROM machine_readings
)
WHERE isfinite(label) AND len(list_filter(features, lambda v: isfinite(v))) = 5
