-- Typed prices, without the columns that hold only dashes.
SELECT file_id, line_no, column_name, zone_id, start_time AS interval_start_utc, number AS price_eur_mwh
FROM {{export_cells}}
WHERE feed = 'price' AND NOT all_dashes
