-- The hourly mart with the last deliveries in place of the history tables.
WITH generation_hours AS {{last_delivered_generation}}, price_hours AS (
    SELECT clean.zone_id, interval_start_utc, price_eur_mwh
    FROM {{price_export_clean}} AS clean JOIN price_files USING (file_id)
    WHERE column_name = 'home_zone_eur_mwh'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY clean.zone_id, interval_start_utc ORDER BY received_at DESC, file_id DESC, line_no DESC
    )
), flow_hours AS (
    SELECT * REPLACE (timezone('UTC', hour_utc) AS hour_utc) FROM {{last_run_flows}}
)
SELECT zone_id, interval_start_utc, total_renewable_mwh, total_generation_mwh, renewable_share_pct,
    price_eur_mwh, net_flow_mwh, trade_position, is_peak_hour, price_band, renewable_share_bucket,
    market_value_keur
FROM {{hourly_mart_build}}
