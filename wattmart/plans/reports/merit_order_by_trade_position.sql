-- Prices per share bucket and trade position.
SELECT zone_id, renewable_share_bucket, trade_position, count(*) AS hour_count,
    count(*) FILTER (price_eur_mwh < 0) AS negative_price_hours,
    avg(renewable_share_pct) AS avg_renewable_share_pct,
    avg(net_flow_mwh) AS avg_net_flow_mwh,
    avg(price_eur_mwh) AS avg_price_eur_mwh,
    any_value(bucket_price) AS bucket_avg_price_eur_mwh,
    100 * hour_count / any_value(bucket_hours) AS bucket_hours_pct
FROM (
    SELECT *, avg(price_eur_mwh) OVER bucket AS bucket_price, count(*) OVER bucket AS bucket_hours
    FROM {{hourly_mart_build}}
    WINDOW bucket AS (PARTITION BY zone_id, renewable_share_bucket)
)
GROUP BY 1, 2, 3
