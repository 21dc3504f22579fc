-- The lines with a wrong number of cells or unreadable times.
SELECT feed, file_id, line_no, zone_id, reason, line_text
FROM {{export_lines}}
WHERE reason IS NOT NULL
