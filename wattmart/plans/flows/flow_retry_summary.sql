-- How each zone-day's requests ended, and why attempts failed.
WITH attempts AS (
    SELECT *, (run_id, neighbor_id, direction) AS request, outcome IN ('data', 'no_data') AS settles
    FROM {{response_outcomes}}
)
SELECT zone_id, request_day,
    count(DISTINCT request) AS requests,
    count(DISTINCT request) FILTER (settles AND attempt <= 1) AS settled_at_once,
    count(DISTINCT request) FILTER (settles) - settled_at_once AS settled_on_retry,
    requests - settled_at_once - settled_on_retry AS given_up,
    count(*) FILTER (outcome = 'timeout') AS timeouts,
    count(*) FILTER (outcome = 'http_error') AS http_errors,
    count(*) FILTER (outcome = 'malformed') AS malformed
FROM attempts
GROUP BY zone_id, request_day
