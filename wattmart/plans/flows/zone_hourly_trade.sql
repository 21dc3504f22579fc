-- Each zone's hourly trade over all neighbours.
SELECT zone_id, timezone('UTC', hour_utc) AS hour_utc, neighbor_count,
    exported::DOUBLE AS total_exports_mwh, imported::DOUBLE AS total_imports_mwh,
    (exported - imported)::DOUBLE AS net_flow_mwh,
    CASE sign(exported - imported) WHEN 1 THEN 'Net Exporter' WHEN -1 THEN 'Net Importer'
        WHEN 0 THEN 'Balanced' ELSE 'Unknown' END AS trade_position
FROM (
    SELECT zone_id, hour_utc, count(DISTINCT neighbor_id) AS neighbor_count,
        sum(total_exports_mwh::DECIMAL(24, 10)) AS exported,
        sum(total_imports_mwh::DECIMAL(24, 10)) AS imported
    FROM flow_hours
    GROUP BY ALL
)
