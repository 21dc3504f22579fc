-- Each border's newest export and import reading.
SELECT zone_id, neighbor_id,
    max(time_utc) FILTER (exported IS NOT NULL) AS export_at_utc,
    last(amount ORDER BY time_utc, received_at, amount) FILTER (exported IS NOT NULL) AS export_mwh,
    max(time_utc) FILTER (imported IS NOT NULL) AS import_at_utc,
    last(amount ORDER BY time_utc, received_at, amount) FILTER (imported IS NOT NULL) AS import_mwh,
    if(export_at_utc = import_at_utc, export_mwh - import_mwh, NULL) AS net_flow_mwh
FROM {{live_readings}}
WHERE neighbor_id IS NOT NULL AND amount IS NOT NULL
GROUP BY zone_id, neighbor_id
