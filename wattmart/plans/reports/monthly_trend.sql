-- The average day of each month.
SELECT zone_id, year, month, count(*) AS days,
    round(sum(share) / (10 * count(share))) / 10 AS avg_renewable_share_pct,
    round(sum(price) / count(*)) / 100 AS avg_price_eur_mwh,
    sum(negative_price_hours)::BIGINT AS negative_price_hours
FROM {{daily_hundredths}}
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
