-- Daily figures from the marts, built on the flow history with all runs applied.
WITH loaded AS {{flow_ingest_daily_upsert}}
SELECT zone_id, date, count(*) AS hour_count,
    round(sum(share) / count(share)) / 100 AS avg_renewable_share_pct,
    round(sum(price) / count(*)) / 100 AS avg_price_eur_mwh,
    count(*) FILTER (trade_position = 'Net Exporter') AS exporter_hours,
    count(*) FILTER (trade_position = 'Net Importer') AS importer_hours,
    count(*) FILTER (trade_position = 'Unknown') AS unknown_hours,
    sum(net_flow_mwh) AS net_flow_mwh
FROM (
    WITH flow_hours AS (SELECT * REPLACE (timezone('UTC', hour_utc) AS hour_utc) FROM loaded)
    SELECT * FROM {{hourly_hundredths}}
)
GROUP BY ALL
