-- The line over each date and the 29 before it.
WITH hours AS (
    SELECT zone_id, date, share, price FROM {{hourly_hundredths}} WHERE share IS NOT NULL
), points AS (
    SELECT *, struct_pack(zone_id, last_date) AS fit_key
    FROM hours JOIN (SELECT DISTINCT zone_id, date AS last_date FROM hours) USING (zone_id)
    WHERE date BETWEEN last_date - 29 AND last_date
)
SELECT fit_key.zone_id, fit_key.last_date AS date, n AS hour_count, day_count,
    mean_x AS avg_renewable_share_pct, mean_y AS avg_price_eur_mwh,
    if(n >= 24, slope, NULL) AS slope, if(n >= 24, r_squared, NULL) AS r_squared
FROM {{fitted_lines}}
