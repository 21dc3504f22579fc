-- The pairs of generation rows and valid prices that were loaded within a week.
SELECT zone_id, interval_start_utc, total_renewable_mwh, total_generation_mwh, renewable_share_pct,
    price_eur_mwh,
    ['Negative', 'Low', 'Medium', 'High'][
        1 + len([edge FOR edge IN [0, 50, 100] IF price_eur_mwh >= edge])
    ] AS price_band,
    timezone('UTC', greatest(generation.loaded_at, price_hours.loaded_at)) AS complete_at
FROM {{totalled_generation}} AS generation JOIN price_hours USING (zone_id, interval_start_utc)
WHERE price_eur_mwh > -500 AND complete_at <= interval_start_utc + INTERVAL 168 HOURS
