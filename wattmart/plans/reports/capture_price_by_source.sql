-- What each renewable source earns per month.
SELECT zone_id, year, month, replace(column_name, '_mwh', '') AS source, count(*) AS hour_count,
    sum(amount::DECIMAL(18, 2))::DOUBLE AS energy_mwh,
    sum(amount * price_eur_mwh) / 1000 AS market_value_keur,
    sum(amount * price_eur_mwh) / nullif(energy_mwh, 0) AS capture_price_eur_mwh,
    avg(price_eur_mwh::DECIMAL(18, 2)) AS base_price_eur_mwh,
    capture_price_eur_mwh / nullif(base_price_eur_mwh, 0) AS value_factor
FROM (
    UNPIVOT {{market_fact_build}}
    ON biomass_mwh, hydropower_mwh, wind_offshore_mwh, wind_onshore_mwh, photovoltaics_mwh,
        other_renewable_mwh
    INTO NAME column_name VALUE amount
)
GROUP BY 1, 2, 3, 4
