-- Every non-empty line after a header, with its start time or the reason for rejecting it.
WITH layouts AS (
    SELECT feed, file_id, count(*) AS width,
        min(column_no) FILTER (column_name = 'start_date') AS start_no,
        min(column_no) FILTER (column_name = 'end_date') AS end_no
    FROM {{export_columns}}
    GROUP BY ALL
), numbered AS (
    SELECT * EXCLUDE (lines), generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line_text
    FROM {{export_texts}}
), timed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(cell, '(?i)[a-z]{3} \d{1,2}, \d{4} (0?[1-9]|1[0-2]):\d\d [AP]M')
            THEN try_strptime(cell, '%b %d, %Y %I:%M %p') END
        FOR cell IN [cells[start_no], cells[end_no]]
    ] AS times
    FROM (SELECT *, string_split(line_text, ';') AS cells FROM numbered)
    JOIN layouts USING (feed, file_id)
    WHERE line_no > 1 AND line_text <> ''
)
SELECT *, times[1] AS start_time,
    CASE WHEN len(cells) <> width THEN 'cell_count' WHEN list_count(times) < 2 THEN 'bad_time' END AS reason
FROM timed
