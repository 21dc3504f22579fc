-- The typical day.
SELECT zone_id, season, is_weekend, hour, count(*) AS hour_count,
    quantile_cont(price_eur_mwh, 0.25) AS p25_eur_mwh,
    quantile_cont(price_eur_mwh, 0.5) AS median_eur_mwh,
    quantile_cont(price_eur_mwh, 0.75) AS p75_eur_mwh,
    avg(price_eur_mwh) AS avg_price_eur_mwh,
    avg(renewable_share_pct) AS avg_renewable_share_pct,
    avg(photovoltaics_mwh) AS avg_solar_mwh,
    count(*) FILTER (price_eur_mwh < 0) AS negative_price_hours
FROM {{market_fact_build}}
GROUP BY ALL
