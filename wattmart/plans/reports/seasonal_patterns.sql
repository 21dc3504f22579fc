-- The average day of each season.
SELECT zone_id, season, list_position(['Winter', 'Spring', 'Summer', 'Autumn'], season) AS season_order,
    round(sum(share) / (10 * count(share))) / 10 AS avg_renewable_share_pct,
    round(sum(price) / count(*)) / 100 AS avg_price_eur_mwh,
    round(sum(wind) / (100 * count(wind))) AS avg_daily_wind_mwh,
    round(sum(solar) / (100 * count(solar))) AS avg_daily_solar_mwh,
    sum(negative_price_hours)::BIGINT AS total_negative_price_hours
FROM {{daily_hundredths}}
GROUP BY ALL
ORDER BY zone_id, season_order
