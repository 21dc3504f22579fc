-- The labelled hourly fact rows.
SELECT zone_id, interval_start_utc, biomass_mwh, hydropower_mwh, wind_offshore_mwh, wind_onshore_mwh,
    photovoltaics_mwh, other_renewable_mwh, total_renewable_mwh, total_generation_mwh,
    renewable_share_pct, price_eur_mwh, total_exports_mwh, total_imports_mwh, net_flow_mwh,
    interval_start_utc::DATE AS date,
    hour(interval_start_utc)::INT AS hour,
    year(date)::INT AS year,
    month(date)::INT AS month,
    dayofweek(date)::INT + 1 AS day_of_week,
    isodow(date) > 5 AS is_weekend,
    ['Winter', 'Spring', 'Summer', 'Autumn'][quarter(date + INTERVAL 1 MONTH)] AS season,
    ['Negative', 'Low', 'Medium', 'High'][
        1 + len([edge FOR edge IN [0, 50, 100] IF price_eur_mwh >= edge])
    ] AS price_band,
    coalesce(trade_position, 'Unknown') AS trade_position
FROM {{totalled_generation}}
JOIN price_hours USING (zone_id, interval_start_utc)
LEFT JOIN (SELECT *, hour_utc AS interval_start_utc FROM {{zone_hourly_trade}})
    USING (zone_id, interval_start_utc)
WHERE price_eur_mwh > -500
