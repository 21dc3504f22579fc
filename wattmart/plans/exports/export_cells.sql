-- Every value cell of the accepted lines, with its number if it holds one.
WITH cells AS (
    SELECT feed, file_id, zone_id, line_no, start_time, column_name, cells[column_no] AS cell,
        trim(replace(cell, ',', ''), ' ') AS bare
    FROM {{export_lines}} JOIN {{export_columns}} USING (feed, file_id)
    WHERE reason IS NULL AND is_first AND column_name NOT IN ('start_date', 'end_date')
)
SELECT *,
    CASE WHEN regexp_full_match(bare, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
        AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) END AS number,
    bool_and(cell = '-') OVER (PARTITION BY feed, file_id, column_name) AS all_dashes
FROM cells
