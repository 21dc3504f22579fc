-- The monthly generation mix, next to that of a year before.
WITH hours AS (
    SELECT zone_id, interval_start_utc, replace(column_name, '_mwh', '') AS source,
        avg(amount::DECIMAL(18, 2)) AS amount
    FROM (UNPIVOT generation_hours ON COLUMNS('_mwh$') INTO NAME column_name VALUE amount)
    WHERE interval_start_utc IS NOT NULL AND column_name <> 'pumped_storage_mwh'
    GROUP BY ALL
), months AS (
    SELECT zone_id, year(interval_start_utc)::INT AS year, month(interval_start_utc)::INT AS month,
        source, count(*) AS hour_count, sum(amount::DECIMAL(24, 10)) AS energy_mwh
    FROM hours
    GROUP BY ALL
), mix AS (
    SELECT * REPLACE (energy_mwh::DOUBLE AS energy_mwh),
        100 * energy_mwh::DOUBLE
            / nullif(sum(energy_mwh) OVER (PARTITION BY zone_id, year, month), 0) AS mix_pct
    FROM months
)
SELECT * FROM mix
LEFT JOIN (SELECT zone_id, year + 1 AS year, month, source, mix_pct AS prior_year_mix_pct FROM mix)
    USING (zone_id, year, month, source)
