-- The responses without a data document.
SELECT response_id, run_id, zone_id, neighbor_id, direction, request_day, attempt, outcome,
    CASE WHEN outcome = 'no_data' THEN
        coalesce(nullif(regexp_extract(xml, '(?s)<text>(.*?)</text>', 1), ''), 'unknown')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&')
    END AS reason
FROM {{response_outcomes}}
WHERE outcome <> 'data'
