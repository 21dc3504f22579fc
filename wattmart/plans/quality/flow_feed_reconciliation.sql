-- Stored against live hours, on the zone-days that both cover.
WITH hours AS (
    SELECT zone_id, neighbor_id, hour_utc::DATE AS date,
        source_rows IS NOT NULL AS is_stored, reading_count IS NOT NULL AS is_live,
        abs(coalesce(kept.total_exports_mwh, 0) - live.total_exports_mwh)
            + abs(coalesce(kept.total_imports_mwh, 0) - live.total_imports_mwh) AS gap
    FROM {{flow_history_compaction}} AS kept
    FULL JOIN {{flow_hourly_rollup}} AS live USING (zone_id, neighbor_id, hour_utc)
), shared_days AS (
    SELECT zone_id, date FROM hours GROUP BY ALL HAVING bool_or(is_stored) AND bool_or(is_live)
)
SELECT zone_id, neighbor_id, date,
    count(*) FILTER (is_stored AND is_live) AS both_hours,
    count(*) FILTER (NOT is_live) AS stored_only_hours,
    count(*) FILTER (NOT is_stored) AS live_only_hours,
    sum(gap) FILTER (is_stored) AS total_gap_mwh,
    max(gap) FILTER (is_stored) AS max_gap_mwh
FROM hours JOIN shared_days USING (zone_id, date)
GROUP BY ALL
