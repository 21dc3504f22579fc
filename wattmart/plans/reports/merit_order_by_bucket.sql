-- Prices per share bucket.
SELECT zone_id, renewable_share_bucket, count(*) AS hour_count,
    round(sum(share) / (10 * count(share))) / 10 AS avg_renewable_pct,
    round(sum(price) / hour_count) / 100 AS avg_price_eur_mwh,
    min(price) / 100 AS min_price_eur_mwh,
    max(price) / 100 AS max_price_eur_mwh,
    count(*) FILTER (price < 0) AS negative_price_hours,
    round(1000 * negative_price_hours / hour_count) / 10 AS negative_price_pct
FROM {{hourly_hundredths}}
GROUP BY 1, 2
ORDER BY 1, 2
