-- The current row of each border-hour.
SELECT * REPLACE (timezone('UTC', hour_utc) AS hour_utc, timezone('UTC', loaded_at) AS loaded_at)
FROM (
    SELECT *, count(*) OVER (PARTITION BY zone_id, neighbor_id, hour_utc) AS source_rows
    FROM flow_hours
    QUALIFY 1 = row_number() OVER (
        PARTITION BY zone_id, neighbor_id, hour_utc
        ORDER BY loaded_at DESC, total_exports_mwh DESC NULLS LAST, total_imports_mwh DESC NULLS LAST
    )
)
