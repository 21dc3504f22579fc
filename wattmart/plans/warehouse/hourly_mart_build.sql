-- The enriched fact rows. Quotients are cut off after three decimals and then rounded to two,
-- which is exact for halves away from zero.
WITH hundredths AS (
    SELECT * RENAME (price_band AS spark_price_band),
        (100 * wind_offshore_mwh)::HUGEINT + (100 * wind_onshore_mwh)::HUGEINT AS wind,
        (100 * photovoltaics_mwh)::HUGEINT AS solar,
        (100 * biomass_mwh)::HUGEINT AS biomass,
        (100 * total_renewable_mwh)::HUGEINT AS renewable,
        (100 * total_generation_mwh)::HUGEINT AS generation,
        (100 * price_eur_mwh)::HUGEINT AS price
    FROM {{market_fact_build}}
)
SELECT zone_id, interval_start_utc, date, year::BIGINT AS year, month::BIGINT AS month,
    hour::BIGINT AS hour, day_of_week::BIGINT AS day_of_week, is_weekend,
    isodow(date) <= 5 AND hour >= 8 AND hour < 20 AS is_peak_hour, season,
    ['1 — Low (0–25%)', '2 — Medium-Low (25–50%)', '3 — Medium-High (50–75%)', '4 — High (75–100%)'][
        4 - len([edge FOR edge IN [25, 50, 75] IF renewable_share_pct < edge])
    ] AS renewable_share_bucket,
    ['Negative', 'Low (0–50)', 'Medium (50–100)', 'High (100–200)', 'Very High (>200)'][
        5 - len([edge FOR edge IN [0, 50, 100, 200] IF price_eur_mwh < edge])
    ] AS price_band,
    spark_price_band, trade_position, biomass_mwh, hydropower_mwh, wind_offshore_mwh, wind_onshore_mwh,
    photovoltaics_mwh, other_renewable_mwh, wind / 100 AS total_wind_mwh, total_renewable_mwh,
    total_generation_mwh, renewable_share_pct,
    round(100000 * wind // nullif(generation, 0) / 10) / 100 AS wind_share_pct,
    round(100000 * solar // nullif(generation, 0) / 10) / 100 AS solar_share_pct,
    round(100000 * biomass // nullif(generation, 0) / 10) / 100 AS biomass_share_pct,
    price_eur_mwh, total_exports_mwh, total_imports_mwh, net_flow_mwh,
    round(generation * price // 10000 / 10) / 100 AS market_value_keur,
    round(renewable * price // 10000 / 10) / 100 AS renewable_market_value_keur
FROM hundredths
