-- Each zone's line of price on share.
WITH points AS (SELECT *, zone_id AS fit_key FROM {{hourly_hundredths}})
SELECT fit_key AS zone_id, n AS hour_count, slope, intercept, sign(xy) * sqrt(r_squared) AS correlation,
    r_squared,
    CASE WHEN n > 2 AND xx > 0 THEN sqrt(yy * coalesce(rest, 0) / xx / (n - 2)) END AS slope_std_error,
    CASE WHEN n > 2 AND xx > 0 THEN yy > 0 AND p_value < 0.0001 END AS significant
FROM {{fitted_lines}}
