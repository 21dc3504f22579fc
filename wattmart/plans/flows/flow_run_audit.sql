-- Each run's planned requests by their best answer.
WITH responses AS (
    SELECT * FROM {{response_outcomes}}
    LEFT JOIN (SELECT response_id, count(*) AS found FROM {{flow_xml_points}} GROUP BY ALL) USING (response_id)
), requests AS (
    SELECT run_id, count(response_id) AS tries, sum(found) AS found,
        CASE WHEN bool_or(outcome = 'data') THEN 'delivered' WHEN bool_or(outcome = 'no_data') THEN 'no_data'
            WHEN tries > 0 THEN 'failed' ELSE 'unsent' END AS state
    FROM {{flow_request_manifest}}
    LEFT JOIN responses USING (run_id, zone_id, neighbor_id, request_day, direction)
    GROUP BY run_id, neighbor_id, request_day, is_export
)
SELECT run_id, zone_id, count(state) AS planned,
    count(*) FILTER (state = 'delivered') AS delivered,
    count(*) FILTER (state = 'no_data') AS no_data,
    count(*) FILTER (state = 'failed') AS failed,
    count(*) FILTER (state = 'unsent') AS unsent,
    coalesce(sum(tries), 0)::BIGINT AS attempts,
    coalesce(sum(found), 0)::BIGINT AS points,
    CASE WHEN points = 0 THEN 'empty' WHEN failed + unsent > 0 THEN 'partial' ELSE 'complete' END AS status
FROM load_runs LEFT JOIN requests USING (run_id)
GROUP BY run_id, zone_id
