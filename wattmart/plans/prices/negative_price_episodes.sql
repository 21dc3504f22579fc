-- The runs of negative prices.
SELECT zone_id, min(interval_start_utc) AS start_utc, max(interval_start_utc) + INTERVAL 1 HOUR AS end_utc,
    count(*) AS hour_count, avg(price_eur_mwh) AS avg_price_eur_mwh,
    min(price_eur_mwh) AS min_price_eur_mwh,
    first(interval_start_utc ORDER BY price_eur_mwh, interval_start_utc) AS trough_utc
FROM (
    SELECT *, interval_start_utc
        - to_hours(row_number() OVER (PARTITION BY zone_id ORDER BY interval_start_utc)) AS run
    FROM {{current_prices}}
    WHERE price_eur_mwh < 0
)
GROUP BY zone_id, run
