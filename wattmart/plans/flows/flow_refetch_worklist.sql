-- The planned requests without a settling answer.
SELECT zone_id, neighbor_id, request_day, direction, planned_runs, count(response_id) AS attempts,
    timezone('UTC', max(fetched_at)) AS last_fetched_at,
    last(http_status ORDER BY fetched_at, response_id) AS last_http_status
FROM (
    SELECT zone_id, neighbor_id, request_day, direction, count(DISTINCT run_id) AS planned_runs
    FROM {{flow_request_manifest}}
    GROUP BY ALL
)
LEFT JOIN {{response_outcomes}} USING (zone_id, neighbor_id, request_day, direction)
GROUP BY zone_id, neighbor_id, request_day, direction, planned_runs
HAVING count(*) FILTER (outcome IN ('data', 'no_data')) = 0
