-- The zone-hours that generation or prices hold more than once.
WITH generation AS (
    SELECT zone_id, interval_start_utc, count(*) AS n, count(DISTINCT [*COLUMNS('_mwh$')]) AS versions
    FROM generation_hours GROUP BY zone_id, interval_start_utc
), prices AS (
    SELECT zone_id, interval_start_utc, count(*) AS n, count(DISTINCT [price_eur_mwh]) AS versions,
        count(*) FILTER (price_eur_mwh > -500) AS usable
    FROM price_hours GROUP BY ALL
)
SELECT zone_id, interval_start_utc,
    coalesce(generation.n, 0) AS generation_rows, coalesce(generation.versions, 0) AS generation_versions,
    coalesce(prices.n, 0) AS price_rows, coalesce(prices.versions, 0) AS price_versions,
    coalesce(generation.n * usable, 0) AS fact_rows
FROM generation FULL JOIN prices USING (zone_id, interval_start_utc)
WHERE interval_start_utc IS NOT NULL AND (generation.n > 1 OR prices.n > 1)
