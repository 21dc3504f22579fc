-- The pauses of more than an hour between a series' usable readings.
SELECT zone_id, neighbor_id, direction, time_utc AS last_seen_utc,
    lead(time_utc) OVER (PARTITION BY zone_id, neighbor_id, direction ORDER BY time_utc) AS resumed_utc,
    date_sub('minute', last_seen_utc, resumed_utc) AS silent_minutes
FROM {{live_readings}}
WHERE NOT is_late AND neighbor_id IS NOT NULL AND amount IS NOT NULL
QUALIFY resumed_utc > last_seen_utc + INTERVAL 60 MINUTES
