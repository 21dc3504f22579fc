-- The days whose prices changed after the morning run.
WITH reported AS (
    SELECT zone_id, interval_start_utc, price_eur_mwh AS first_price
    FROM price_hours
    WHERE timezone('UTC', loaded_at) <= (interval_start_utc::DATE + 1) + TIME '06:10:00'
    QUALIFY price_eur_mwh > -500 AND 1 = row_number() OVER (
        PARTITION BY zone_id, interval_start_utc ORDER BY loaded_at DESC, price_eur_mwh DESC NULLS LAST
    )
)
SELECT zone_id, interval_start_utc::DATE AS date,
    count(*) FILTER (first_price IS DISTINCT FROM price_eur_mwh) AS changed_hours,
    count(first_price) AS first_hours, count(price_eur_mwh) AS final_hours,
    avg(first_price) AS first_avg_eur_mwh, avg(price_eur_mwh) AS final_avg_eur_mwh
FROM reported FULL JOIN {{current_prices}} USING (zone_id, interval_start_utc)
GROUP BY ALL
HAVING changed_hours > 0
