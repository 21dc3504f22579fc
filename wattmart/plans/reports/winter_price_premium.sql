-- Winter against summer prices.
SELECT zone_id,
    count(*) FILTER (season = 'Winter') AS winter_hours,
    count(*) FILTER (season = 'Summer') AS summer_hours,
    avg(price) FILTER (season = 'Winter') / 100 AS winter_avg_eur_mwh,
    avg(price) FILTER (season = 'Summer') / 100 AS summer_avg_eur_mwh,
    100 * (winter_avg_eur_mwh / nullif(summer_avg_eur_mwh, 0) - 1) AS premium_pct
FROM {{hourly_hundredths}}
GROUP BY zone_id
