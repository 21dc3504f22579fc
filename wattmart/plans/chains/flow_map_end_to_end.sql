-- Arcs and border statuses side by side, on the flow history with all runs applied.
WITH loaded AS {{flow_ingest_daily_upsert}}
SELECT zone_id, neighbor_id, neighbor_name, coalesce(row_count, 0) AS row_count, first_hour_utc,
    last_hour_utc, avg_net_flow_mwh, status, from_latitude, from_longitude, to_latitude,
    to_longitude, color, line_width, label
FROM (
    WITH flow_hours AS (SELECT * FROM loaded)
    SELECT zone_id, neighbor_id, status,
        coalesce(drawn.neighbor_name, listed.neighbor_name) AS neighbor_name,
        coalesce(drawn.avg_net_flow_mwh, listed.avg_net_flow_mwh) AS avg_net_flow_mwh,
        from_latitude, from_longitude, to_latitude, to_longitude, color, drawn.line_width, label
    FROM {{flow_map_arcs}} AS drawn
    FULL JOIN {{flow_map_border_status}} AS listed USING (zone_id, neighbor_id)
)
LEFT JOIN (
    SELECT zone_id, neighbor_id, count(*) AS row_count, min(hour_utc) AS first_hour_utc,
        max(hour_utc) AS last_hour_utc
    FROM loaded
    WHERE total_exports_mwh IS NOT NULL AND total_imports_mwh IS NOT NULL
    GROUP BY ALL
) USING (zone_id, neighbor_id)
