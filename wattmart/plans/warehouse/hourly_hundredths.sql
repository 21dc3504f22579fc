-- The hourly mart with its measures also in whole hundredths, whose sums are exact.
SELECT *,
    (100 * renewable_share_pct)::HUGEINT AS share,
    (100 * wind_share_pct)::HUGEINT AS wind_share,
    (100 * solar_share_pct)::HUGEINT AS solar_share,
    (100 * total_generation_mwh)::HUGEINT AS generation,
    (100 * total_renewable_mwh)::HUGEINT AS renewable,
    (100 * total_wind_mwh)::HUGEINT AS wind,
    (100 * photovoltaics_mwh)::HUGEINT AS solar,
    (100 * biomass_mwh)::HUGEINT AS biomass,
    (100 * hydropower_mwh)::HUGEINT AS hydro,
    (100 * price_eur_mwh)::HUGEINT AS price
FROM {{hourly_mart_build}}
