-- Each run's hourly exports and imports.
SELECT run_id, points.zone_id, points.neighbor_id, date_trunc('hour', timestamp_utc) AS hour_utc,
    coalesce(sum(flow_mwh) FILTER (points.direction ^@ 'HOME_to_'), 0) AS total_exports_mwh,
    coalesce(sum(flow_mwh) FILTER (NOT points.direction ^@ 'HOME_to_'), 0) AS total_imports_mwh
FROM {{flow_xml_points}} AS points JOIN flow_responses USING (response_id)
GROUP BY ALL
