-- Peak and off-peak hours of each season.
SELECT zone_id, season, is_peak_hour, count(*) AS hour_count,
    round(sum(share) / (10 * count(share))) / 10 AS avg_renewable_pct,
    round(sum(price) / hour_count) / 100 AS avg_price_eur_mwh,
    round(sqrt(
        (hour_count * sum(price * price) - sum(price) * sum(price))
        / nullif(hour_count * (hour_count - 1), 0)
    )) / 100 AS price_stddev
FROM {{hourly_hundredths}}
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
