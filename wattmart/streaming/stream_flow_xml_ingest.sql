-- Hourly flows from the last response with readings to each request.
WITH counted AS (
    SELECT points.*
    FROM {{flow_xml_points}} AS points JOIN flow_responses USING (response_id)
    QUALIFY 1 = rank() OVER (
        PARTITION BY points.zone_id, points.neighbor_id, points.direction, request_day
        ORDER BY fetched_at DESC, response_id DESC
    )
)
SELECT zone_id, neighbor_id, date_trunc('hour', timestamp_utc) AS hour_utc,
    coalesce(sum(flow_mwh) FILTER (direction ^@ 'HOME_to_'), 0) AS total_exports_mwh,
    coalesce(sum(flow_mwh) FILTER (NOT direction ^@ 'HOME_to_'), 0) AS total_imports_mwh,
    count(*) AS point_count
FROM counted
GROUP BY ALL
