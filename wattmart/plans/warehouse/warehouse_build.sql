-- What each model holds per zone.
WITH zones AS (
    SELECT zone_id, count(*) AS hour_count, count(*) FILTER (price_eur_mwh < 0) AS negative_price_hours,
        count(DISTINCT date) AS days,
        count(DISTINCT (renewable_share_bucket, season, is_peak_hour, is_weekend, year)) AS segments
    FROM {{hourly_mart_build}}
    GROUP BY ALL
)
SELECT unnest(['staged_fact', 'enriched_fact', 'hourly_mart', 'daily_mart', 'merit_order_mart']) AS model,
    zone_id,
    unnest(['staging', 'intermediate', 'marts', 'marts', 'marts']) AS layer,
    unnest(['view', 'view', 'table', 'table', 'table']) AS stored_as,
    unnest([hour_count, hour_count, hour_count, days, segments]) AS row_count,
    hour_count, negative_price_hours
FROM zones
