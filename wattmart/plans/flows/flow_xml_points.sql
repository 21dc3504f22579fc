-- The readings in the data documents.
WITH periods AS (
    SELECT response_id, zone_id, neighbor_id, direction,
        unnest(regexp_extract_all(xml, '(?s)<Period>.*?</Period>')) AS period
    FROM {{response_outcomes}}
    WHERE outcome = 'data'
), points AS (
    SELECT * EXCLUDE (period),
        try_strptime(regexp_extract(period, '<start>\s*(.*?)\s*</', 1), '%Y-%m-%dT%H:%MZ') AS start,
        regexp_extract(period, '<resolution>\s*(.*?)\s*</', 1) AS resolution,
        unnest(regexp_extract_all(period, '(?s)<Point>.*?</Point>|<Point/>')) AS point
    FROM periods
), typed AS (
    SELECT *,
        CASE WHEN resolution = '' OR resolution LIKE '%60%' THEN 60
            WHEN resolution = 'PT30M' THEN 30 ELSE 15 END AS step_minutes,
        regexp_extract(point, '<position>\s*(.*?)\s*</', 1) AS place,
        CASE WHEN place = '' THEN 1
            WHEN regexp_full_match(place, '\+?\d+') THEN try_cast(place AS INT) END AS "position",
        regexp_extract(point, '<quantity>\s*([-+.\deE]*)\s*</', 1) AS quantity
    FROM points
)
SELECT response_id, zone_id, neighbor_id, direction,
    start + to_minutes(step_minutes * ("position" - 1)) AS timestamp_utc, step_minutes, "position",
    CASE WHEN isfinite(try_cast(quantity AS DOUBLE)) THEN try_cast(quantity AS DOUBLE) END AS flow_mwh
FROM typed
WHERE start IS NOT NULL AND "position" BETWEEN 1 AND 99999
