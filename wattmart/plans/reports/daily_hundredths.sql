-- The daily mart with its measures also in whole hundredths, whose sums are exact.
SELECT *, (100 * avg_renewable_share_pct)::HUGEINT AS share, (100 * avg_price_eur_mwh)::HUGEINT AS price,
    (100 * daily_wind_mwh)::HUGEINT AS wind, (100 * daily_solar_mwh)::HUGEINT AS solar
FROM {{daily_mart_build}}
