-- Net flows against the price difference across each border.
WITH prices AS {{current_prices}}, hours AS (
    SELECT flows.zone_id, neighbor_id, hour_utc, total_exports_mwh - total_imports_mwh AS net,
        there.price_eur_mwh - here.price_eur_mwh AS spread
    FROM {{flow_history_compaction}} AS flows
    JOIN prices AS here ON here.zone_id = flows.zone_id AND here.interval_start_utc = hour_utc
    JOIN prices AS there ON there.zone_id = neighbor_id AND there.interval_start_utc = hour_utc
)
SELECT zone_id, neighbor_id, year(hour_utc)::INT AS year, month(hour_utc)::INT AS month,
    count(*) AS hour_count, count(*) FILTER (spread = 0) AS equal_price_hours,
    count(*) FILTER (sign(net) * sign(spread) = -1) AS counter_flow_hours,
    avg(spread) AS avg_spread_eur_mwh, avg(abs(spread)) AS avg_abs_spread_eur_mwh,
    sum(net * spread) / 1000 AS congestion_income_keur
FROM hours
WHERE net IS NOT NULL
GROUP BY ALL
