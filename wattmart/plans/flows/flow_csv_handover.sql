-- The flow history as it comes back from CSV.
SELECT zone_id, neighbor_id, strftime(timezone('UTC', hour_utc), '%Y-%m-%d %H:%M:%S+00:00') AS hour_text,
    timezone('UTC', hour_utc) AS hour_utc, total_exports_mwh, total_imports_mwh
FROM flow_hours
