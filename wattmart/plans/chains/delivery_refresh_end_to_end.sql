-- The days of a full build from the merged histories, beside those of one from the given history.
WITH first_days AS {{daily_mart_build}},
merged_generation AS {{generation_history_upsert}},
merged_prices AS {{price_history_upsert}},
merged_flows AS {{flow_ingest_daily_upsert}}
SELECT zone_id, date,
    coalesce(first_days.hour_count, 0) AS hour_count_before,
    first_days.avg_price_eur_mwh AS avg_price_before_eur_mwh,
    days.hour_count, days.daily_generation_mwh, days.avg_renewable_share_pct,
    days.avg_price_eur_mwh, days.negative_price_hours, unknown_hours, net_flow_mwh
FROM (
    WITH generation_hours AS (SELECT * FROM merged_generation),
    price_hours AS (SELECT * FROM merged_prices),
    flow_hours AS (SELECT * REPLACE (timezone('UTC', hour_utc) AS hour_utc) FROM merged_flows)
    SELECT * FROM {{daily_mart_build}}
    JOIN (
        SELECT zone_id, date, count(*) FILTER (trade_position = 'Unknown') AS unknown_hours,
            sum(net_flow_mwh) AS net_flow_mwh
        FROM {{hourly_mart_build}}
        GROUP BY ALL
    ) USING (zone_id, date)
) AS days
LEFT JOIN first_days USING (zone_id, date)
