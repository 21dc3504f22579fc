-- The part of each zone's fact rows without flow data.
SELECT zone_id, count(*) AS total_rows, count(*) FILTER (trade_position = 'Unknown') AS unknown_rows,
    round_even(1000 * unknown_rows / total_rows, 0) / 10 AS unknown_pct
FROM {{market_fact_build}}
GROUP BY zone_id
