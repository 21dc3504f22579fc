-- For each border-day, the rows of the last run that has any.
SELECT flows.* EXCLUDE (run_id), run_id AS source_run_id
FROM {{flow_ingest_runs}} AS flows JOIN load_runs USING (run_id)
QUALIFY 1 = rank() OVER (
    PARTITION BY flows.zone_id, neighbor_id, hour_utc::DATE ORDER BY started_at DESC, run_id DESC
)
