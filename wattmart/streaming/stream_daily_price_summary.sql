-- Daily statistics of the current prices.
SELECT zone_id, interval_start_utc::DATE AS date, count(*) AS hour_count,
    count(*) FILTER (price_eur_mwh < 0) AS negative_price_hours,
    round(sum((100 * price_eur_mwh)::BIGINT) / count(*)) / 100 AS avg_price_eur_mwh,
    min(price_eur_mwh) AS min_price_eur_mwh, max(price_eur_mwh) AS max_price_eur_mwh
FROM {{current_prices}}
GROUP BY ALL
