-- Price statistics by share bucket and time of use.
SELECT zone_id, renewable_share_bucket, season, is_peak_hour, is_weekend, year, count(*) AS hour_count,
    round(sum(share) / count(share)) / 100 AS avg_renewable_share_pct,
    round(sum(wind_share) / count(wind_share)) / 100 AS avg_wind_share_pct,
    round(sum(solar_share) / count(solar_share)) / 100 AS avg_solar_share_pct,
    round(sum(generation) / count(generation)) / 100 AS avg_total_generation_mwh,
    round(sum(renewable) / count(renewable)) / 100 AS avg_renewable_mwh,
    round(sum(price) / hour_count) / 100 AS avg_price_eur_mwh,
    min(price) / 100 AS min_price_eur_mwh,
    max(price) / 100 AS max_price_eur_mwh,
    round(sqrt(
        (hour_count * sum(price * price) - sum(price) * sum(price))
        / nullif(hour_count * (hour_count - 1), 0)
    )) / 100 AS stddev_price_eur_mwh,
    count(*) FILTER (price < 0) AS negative_price_hours,
    round(10000 * negative_price_hours / hour_count) / 100 AS negative_price_pct
FROM {{hourly_hundredths}}
GROUP BY 1, 2, 3, 4, 5, 6
