-- Local times resolved by trying the clock's offsets of the day before and the day after.
WITH clocked AS (
    SELECT feed, file_id, line_no, zone_id, start_time AS local_time, zones.name IS NOT NULL AS is_known,
        coalesce(zones.name, 'UTC') AS clock,
        row_number() OVER (PARTITION BY feed, file_id, start_time ORDER BY line_no) AS showing
    FROM {{export_lines}}
    LEFT JOIN pg_timezone_names() AS zones ON zones.name = coalesce(time_zone, 'UTC')
    WHERE reason IS NULL
), tried AS (
    SELECT *, [
        local_time - (timezone(clock, timezone('UTC', nearby)) - nearby)
        FOR nearby IN [local_time - INTERVAL 1 DAY, local_time + INTERVAL 1 DAY]
    ] AS candidates
    FROM clocked
), matched AS (
    SELECT *, list_distinct([
        utc FOR utc IN candidates IF is_known AND timezone(clock, timezone('UTC', utc)) = local_time
    ]) AS instants
    FROM tried
)
SELECT feed, file_id, line_no, zone_id, local_time,
    if(showing = 1, list_min(instants), list_max(instants)) AS interval_start_utc,
    if(is_known, ['nonexistent', 'plain', 'ambiguous'][len(instants) + 1], 'unknown_clock') AS status
FROM matched
