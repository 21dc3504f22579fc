-- The slope's p-value per zone, season and hour of day.
WITH points AS (SELECT *, struct_pack(zone_id, season, hour) AS fit_key FROM {{hourly_hundredths}})
SELECT fit_key.zone_id, fit_key.season, fit_key.hour::INT AS hour, n AS hour_count, slope,
    greatest(p_value, 1e-9) AS p_value, p_value < 0.0001 AS significant
FROM {{fitted_lines}}
WHERE n >= 3 AND xx > 0 AND yy > 0
