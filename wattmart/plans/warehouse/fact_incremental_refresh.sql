-- The fact table per zone and month, before and after the rows loaded from the cut-off on.
WITH early_generation AS (
    SELECT * FROM generation_hours WHERE loaded_at < TIMESTAMPTZ '2021-01-02 00:00:00+00'
), early_prices AS (
    SELECT * FROM price_hours WHERE loaded_at < TIMESTAMPTZ '2021-01-02 00:00:00+00'
), earlier AS (
    SELECT zone_id, year(interval_start_utc)::INT AS year, month(interval_start_utc)::INT AS month,
        count(*) AS stored
    FROM early_generation JOIN early_prices USING (zone_id, interval_start_utc)
    WHERE price_eur_mwh > -500
    GROUP BY ALL
), touched_months AS (
    SELECT DISTINCT year(start)::INT AS year, month(start)::INT AS month, true AS is_touched
    FROM (
        SELECT interval_start_utc AS start, loaded_at FROM generation_hours
        UNION ALL SELECT interval_start_utc, loaded_at FROM price_hours
        UNION ALL SELECT timezone('UTC', hour_utc), loaded_at FROM flow_hours
    )
    WHERE loaded_at >= TIMESTAMPTZ '2021-01-02 00:00:00+00'
)
SELECT zone_id, year, month, coalesce(is_touched, false) AS touched, coalesce(stored, 0) AS rows_before,
    count(*) AS rows_after, avg(price_eur_mwh) AS avg_price_eur_mwh, sum(net_flow_mwh) AS net_flow_mwh,
    count(*) FILTER (trade_position = 'Unknown') AS unknown_rows
FROM {{market_fact_build}}
LEFT JOIN earlier USING (zone_id, year, month)
LEFT JOIN touched_months USING (year, month)
GROUP BY ALL
