-- What the cells of each column held.
SELECT feed, zone_id, column_name,
    count(DISTINCT file_id) AS file_count,
    count(DISTINCT file_id) FILTER (all_dashes) AS all_dash_files,
    count(number) AS number_cells,
    count(*) FILTER (cell = '-') AS dash_cells,
    count(*) FILTER (cell = '') AS empty_cells,
    count(*) - number_cells - dash_cells - empty_cells AS unreadable_cells,
    min(number) AS min_value,
    max(number) AS max_value
FROM {{export_cells}}
GROUP BY feed, zone_id, column_name
