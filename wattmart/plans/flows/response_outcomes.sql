-- Each response's outcome and its XML without prefixes. SQL can't check XML in full: a body
-- counts as well-formed here if it ends by closing its root element.
WITH plain AS (
    SELECT * EXCLUDE (body), regexp_replace(body, '<(/?)[\w.-]+:', '<\1', 'g') AS xml,
        regexp_extract(xml, '<([A-Za-z][\w.-]*)', 1) AS root
    FROM flow_responses
)
SELECT *, CASE
    WHEN http_status IS NULL THEN 'timeout'
    WHEN http_status <> 200 THEN 'http_error'
    WHEN xml IS NULL OR NOT ends_with(regexp_replace(xml, '\s+$', ''), '</' || root || '>') THEN 'malformed'
    WHEN root = 'Acknowledgement_MarketDocument' THEN 'no_data'
    ELSE 'data' END AS outcome
FROM plain
