-- The valid price of each zone-hour's latest load.
SELECT zone_id, interval_start_utc, price_eur_mwh
FROM price_hours
WHERE interval_start_utc IS NOT NULL
QUALIFY price_eur_mwh > -500 AND 1 = row_number() OVER (
    PARTITION BY zone_id, interval_start_utc ORDER BY loaded_at DESC, price_eur_mwh DESC NULLS LAST
)
