-- The files of both feeds, split into lines.
SELECT * EXCLUDE (csv_text), regexp_split_to_array(nullif(csv_text, ''), '\r?\n') AS lines
FROM (
    SELECT 'generation' AS feed, * FROM generation_files
    UNION ALL BY NAME
    SELECT 'price' AS feed, * FROM price_files
)
