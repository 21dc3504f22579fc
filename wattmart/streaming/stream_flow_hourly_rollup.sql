-- Hourly totals of the newest version of each reading that wasn't late.
SELECT zone_id, neighbor_id, hour_utc, coalesce(sum(exported), 0) AS total_exports_mwh,
    coalesce(sum(imported), 0) AS total_imports_mwh, count(*) AS reading_count
FROM (
    SELECT * FROM {{live_readings}}
    WHERE neighbor_id IS NOT NULL AND NOT is_late
    QUALIFY 1 = row_number() OVER (
        PARTITION BY zone_id, neighbor_id, direction, time_utc
        ORDER BY received_at DESC, amount DESC NULLS LAST
    )
)
GROUP BY ALL
