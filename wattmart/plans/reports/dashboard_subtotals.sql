-- Market-wide figures with subtotals.
SELECT coalesce(y::VARCHAR, 'ALL') AS year, coalesce(s, 'ALL') AS season,
    coalesce(b, 'ALL') AS renewable_share_bucket, coalesce(t, 'ALL') AS trade_position,
    count(*) AS hour_count, count(DISTINCT zone_id) AS zone_count,
    count(*) FILTER (price_eur_mwh < 0) AS negative_price_hours,
    avg(price_eur_mwh) AS avg_price_eur_mwh,
    sum(total_generation_mwh) AS generation_mwh,
    sum(total_renewable_mwh) AS renewable_mwh,
    sum(market_value_keur) AS market_value_keur
FROM (
    SELECT * RENAME (year AS y, season AS s, renewable_share_bucket AS b, trade_position AS t)
    FROM {{hourly_mart_build}}
)
GROUP BY CUBE (y, s, b, t)
HAVING count(*) > 0
