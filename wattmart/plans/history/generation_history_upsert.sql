-- The generation history after the deliveries have replaced their hours.
WITH winners AS {{last_delivered_generation}}, seeded AS (
    SELECT DISTINCT zone_id, interval_start_utc, 'replaced' AS kind FROM generation_hours
)
SELECT * EXCLUDE (loaded_at), NULL::BIGINT AS source_file_id, 'kept' AS change_kind
FROM generation_hours ANTI JOIN winners USING (zone_id, interval_start_utc)
UNION ALL BY NAME
SELECT winners.* EXCLUDE (file_id, line_no, total_renewable_mwh, total_generation_mwh, renewable_share_pct),
    file_id AS source_file_id, coalesce(kind, 'added') AS change_kind
FROM winners LEFT JOIN seeded USING (zone_id, interval_start_utc)
