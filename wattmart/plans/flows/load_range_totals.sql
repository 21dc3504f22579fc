-- The readings in each run's range.
SELECT run_id, runs.zone_id, from_day, to_day, count(time_utc) AS reading_count,
    coalesce(sum(exported), 0) AS total_exports_mwh, coalesce(sum(imported), 0) AS total_imports_mwh
FROM {{run_ranges}} AS runs
LEFT JOIN {{live_readings}} AS readings
    ON readings.zone_id = runs.zone_id AND time_utc >= from_day AND time_utc < to_day
GROUP BY ALL
