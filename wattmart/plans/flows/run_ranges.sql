-- The half-open range of days of each run.
SELECT run_id, zone_id,
    if(is_range, range_start, one_day) AS from_day, if(is_range, range_end, one_day + 1) AS to_day
FROM (
    SELECT *, range_start IS NOT NULL AND range_end IS NOT NULL AS is_range,
        coalesce(single_day, timezone('UTC', started_at)::DATE - 1) AS one_day
    FROM load_runs
)
