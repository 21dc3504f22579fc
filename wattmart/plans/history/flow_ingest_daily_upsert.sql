-- The flow history after all runs have replaced their border-days.
WITH loaded AS (
    SELECT *, hour_utc::DATE AS day FROM {{last_run_flows}}
), seeded AS (
    SELECT zone_id, neighbor_id, timezone('UTC', hour_utc) AS hour_utc, total_exports_mwh,
        total_imports_mwh, timezone('UTC', hour_utc)::DATE AS day
    FROM flow_hours
)
SELECT * EXCLUDE (day) FROM loaded
UNION ALL BY NAME
SELECT * EXCLUDE (day) FROM seeded ANTI JOIN loaded USING (zone_id, neighbor_id, day)
