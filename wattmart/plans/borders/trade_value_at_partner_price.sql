-- Trade with each neighbour at its most recent price.
WITH priced AS (
    SELECT flows.*, date_diff('hour', interval_start_utc, hour_utc) AS age,
        if(age <= 24, price_eur_mwh, NULL) AS price
    FROM {{flow_history_compaction}} AS flows
    ASOF LEFT JOIN {{current_prices}} AS prices
        ON prices.zone_id = neighbor_id AND hour_utc >= interval_start_utc
)
SELECT neighbor_id, year(hour_utc)::INT AS year, month(hour_utc)::INT AS month,
    count(*) FILTER (age = 0) AS same_hour_rows,
    count(*) FILTER (age BETWEEN 1 AND 24) AS carried_rows,
    count(*) FILTER (price IS NULL) AS unpriced_rows,
    sum(total_exports_mwh * price) / 1000 AS export_value_keur,
    sum(total_imports_mwh * price) / 1000 AS import_value_keur
FROM priced
GROUP BY ALL
