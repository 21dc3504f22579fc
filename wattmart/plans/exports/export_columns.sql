-- Every header cell with its normalised name.
WITH headers AS (
    SELECT feed, file_id, string_split(ltrim(lines[1], chr(65279)), ';') AS cells
    FROM {{export_texts}}
), cells AS (
    SELECT feed, file_id, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS raw_header
    FROM headers
), named AS (
    SELECT *,
        raw_header.replace('∅', 'avg').replace('€', 'eur')
            .regexp_replace('\[([^\]]*)\]', ' \1', 'g')
            .regexp_replace('Calculated resolutions', '', 'gi')
            .lower()
            .regexp_replace('[^a-z0-9]+', '_', 'g')
            .trim('_') AS column_name
    FROM cells
)
SELECT *, column_no = min(column_no) OVER (PARTITION BY feed, file_id, column_name) AS is_first
FROM named
