-- Nulls per table, zone and column.
WITH filled AS (
    SELECT 'generation_hours' AS table_name, zone_id, count(*) AS row_count, count(COLUMNS(* EXCLUDE zone_id))
    FROM {{totalled_generation}} GROUP BY zone_id
    UNION ALL BY NAME
    SELECT 'price_hours' AS table_name, zone_id, count(*) AS row_count, count(COLUMNS(* EXCLUDE zone_id))
    FROM price_hours GROUP BY zone_id
    UNION ALL BY NAME
    SELECT 'flow_hours' AS table_name, zone_id, count(*) AS row_count, count(COLUMNS(* EXCLUDE zone_id))
    FROM flow_hours GROUP BY zone_id
)
SELECT table_name, zone_id, column_name, row_count - present AS null_count, row_count,
    100 * null_count / row_count AS null_pct
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, zone_id, row_count)) INTO NAME column_name VALUE present)
WHERE present < row_count
