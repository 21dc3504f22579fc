-- The versions of each zone-hour's price.
WITH loads AS (
    SELECT zone_id, interval_start_utc, timezone('UTC', loaded_at) AS valid_from,
        max(price_eur_mwh) AS price_eur_mwh
    FROM price_hours
    WHERE interval_start_utc IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM loads
    QUALIFY [price_eur_mwh] IS DISTINCT FROM
        lag([price_eur_mwh]) OVER (PARTITION BY zone_id, interval_start_utc ORDER BY valid_from)
)
SELECT zone_id, interval_start_utc, (row_number() OVER versions)::INT AS version_no, price_eur_mwh,
    valid_from, lead(valid_from) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY zone_id, interval_start_utc ORDER BY valid_from)
