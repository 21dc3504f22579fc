-- The stretches between covered hours.
WITH covered AS (
    SELECT 'generation' AS feed, zone_id, interval_start_utc AS start FROM generation_hours
    UNION SELECT 'price', zone_id, interval_start_utc FROM price_hours WHERE price_eur_mwh > -500
    UNION SELECT 'flow', zone_id, timezone('UTC', hour_utc) FROM flow_hours
)
SELECT feed, zone_id, start + INTERVAL 1 HOUR AS gap_start_utc,
    lead(start) OVER (PARTITION BY feed, zone_id ORDER BY start) AS gap_end_utc,
    date_diff('hour', gap_start_utc, gap_end_utc) AS missing_hours
FROM covered
QUALIFY missing_hours > 0
