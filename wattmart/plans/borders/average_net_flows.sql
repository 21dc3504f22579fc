-- Each border's mean net flow.
SELECT zone_id, neighbor_id, count(net) AS nets, avg(net) AS avg_net_flow_mwh
FROM (SELECT *, total_exports_mwh::DECIMAL(24, 10) - total_imports_mwh::DECIMAL(24, 10) AS net FROM flow_hours)
GROUP BY ALL
