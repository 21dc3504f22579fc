-- All readings summed per border and hour.
SELECT zone_id, neighbor_id, hour_utc, coalesce(sum(exported), 0) AS total_exports_mwh,
    coalesce(sum(imported), 0) AS total_imports_mwh, count(*) AS reading_count
FROM {{live_readings}}
WHERE neighbor_id IS NOT NULL
GROUP BY ALL
