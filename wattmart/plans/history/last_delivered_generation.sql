-- The last delivered generation row of each zone-hour.
SELECT clean.*
FROM {{generation_export_clean}} AS clean JOIN generation_files USING (file_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY clean.zone_id, interval_start_utc ORDER BY received_at DESC, file_id DESC, line_no DESC
)
