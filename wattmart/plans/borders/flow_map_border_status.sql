-- The status of every configured border of the reporting zones.
SELECT zone_id, neighbor_id, neighbor_name, coalesce(nets, 0) AS row_count, avg_net_flow_mwh,
    CASE WHEN avg_net_flow_mwh > 0 THEN 'Export' WHEN avg_net_flow_mwh <= 0 THEN 'Import'
        ELSE 'No data' END AS status,
    abs(avg_net_flow_mwh) / 500 AS line_width
FROM (SELECT DISTINCT * FROM zone_borders)
LEFT JOIN {{average_net_flows}} USING (zone_id, neighbor_id)
LEFT JOIN (SELECT zone_id AS neighbor_id, zone_name AS neighbor_name FROM market_zones) USING (neighbor_id)
WHERE zone_id IN (SELECT zone_id FROM flow_hours)
