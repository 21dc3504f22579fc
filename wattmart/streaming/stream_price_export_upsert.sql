-- The last delivered valid price of each zone-hour.
SELECT clean.zone_id, interval_start_utc,
    last(price_eur_mwh ORDER BY received_at, file_id, line_no) AS price_eur_mwh,
    last(file_id ORDER BY received_at, file_id) AS source_file_id,
    count(DISTINCT file_id) AS file_count
FROM {{price_export_clean}} AS clean JOIN price_files USING (file_id)
WHERE column_name = 'home_zone_eur_mwh' AND price_eur_mwh > -500
GROUP BY ALL
