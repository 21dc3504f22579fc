-- The days that aren't exactly 24 different hours.
SELECT zone_id, date, len(hours) AS hour_count, len(list_distinct(hours)) AS distinct_hours,
    [h::INT FOR h IN range(24) IF NOT list_contains(hours, h)] AS missing_hours,
    [h::INT FOR h IN range(24) IF len([other FOR other IN hours IF other = h]) > 1] AS repeated_hours
FROM (SELECT zone_id, date, list(hour) AS hours FROM {{market_fact_build}} GROUP BY ALL)
WHERE hour_count <> 24 OR distinct_hours <> 24
