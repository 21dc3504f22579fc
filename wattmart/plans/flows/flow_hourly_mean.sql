-- The latest version of each reading, averaged per border and hour.
SELECT zone_id, neighbor_id, hour_utc, count(exported) AS export_readings,
    count(imported) AS import_readings, avg(exported) AS mean_export, avg(imported) AS mean_import
FROM (
    SELECT * FROM {{live_readings}}
    WHERE neighbor_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY zone_id, neighbor_id, direction, time_utc
        ORDER BY received_at DESC, amount DESC NULLS LAST
    )
)
GROUP BY ALL
