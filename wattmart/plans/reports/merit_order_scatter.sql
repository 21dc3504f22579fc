-- Every point with its zone's trend.
SELECT zone_id, interval_start_utc, season, renewable_share_pct, price_eur_mwh,
    intercept + slope * renewable_share_pct AS trend_eur_mwh
FROM {{market_fact_build}} JOIN {{price_share_regression}} USING (zone_id)
WHERE renewable_share_pct IS NOT NULL
