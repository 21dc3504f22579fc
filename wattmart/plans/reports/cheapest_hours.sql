-- Each zone's ten cheapest hours.
SELECT zone_id,
    (row_number() OVER (
        PARTITION BY zone_id
        ORDER BY price, interval_start_utc, share NULLS LAST, wind NULLS LAST, solar NULLS LAST
    ))::INT AS price_rank,
    interval_start_utc, season, hour, is_weekend, round(share / 10) / 10 AS renewable_share_pct,
    round(wind / 100) AS wind_mwh, round(solar / 100) AS solar_mwh, price_eur_mwh
FROM {{hourly_hundredths}}
QUALIFY price_rank <= 10
