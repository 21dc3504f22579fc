-- Base, peak and off-peak prices per local date.
SELECT zone_id, civil::DATE AS local_date, count(*) AS hour_count, count(*) FILTER (is_peak) AS peak_hours,
    avg(price_eur_mwh) AS base_eur_mwh,
    avg(price_eur_mwh) FILTER (is_peak) AS peak_eur_mwh,
    avg(price_eur_mwh) FILTER (NOT is_peak) AS off_peak_eur_mwh
FROM (
    SELECT zone_id, price_eur_mwh,
        timezone(coalesce(clocks.name, 'UTC'), timezone('UTC', interval_start_utc)) AS civil,
        isodow(civil) <= 5 AND hour(civil) BETWEEN 8 AND 19 AS is_peak
    FROM {{current_prices}}
    LEFT JOIN market_zones USING (zone_id)
    LEFT JOIN pg_timezone_names() AS clocks ON clocks.name = time_zone
)
GROUP BY ALL
