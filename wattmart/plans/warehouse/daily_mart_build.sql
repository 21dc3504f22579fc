-- Totals and statistics per zone and date.
SELECT zone_id, date, year, month, season, is_weekend,
    sum(generation) / 100 AS daily_generation_mwh,
    sum(renewable) / 100 AS daily_renewable_mwh,
    sum(wind) / 100 AS daily_wind_mwh,
    sum(solar) / 100 AS daily_solar_mwh,
    sum(biomass) / 100 AS daily_biomass_mwh,
    sum(hydro) / 100 AS daily_hydro_mwh,
    round(sum(share) / count(share)) / 100 AS avg_renewable_share_pct,
    max(share) / 100 AS max_renewable_share_pct,
    min(share) / 100 AS min_renewable_share_pct,
    round(sum(price) / count(*)) / 100 AS avg_price_eur_mwh,
    min(price) / 100 AS min_price_eur_mwh,
    max(price) / 100 AS max_price_eur_mwh,
    count(*) FILTER (price < 0) AS negative_price_hours,
    count(*) AS hour_count
FROM {{hourly_hundredths}}
GROUP BY ALL
