-- The generation rows with totals and share.
WITH sums AS (
    SELECT *,
        list_sum([
            biomass_mwh, hydropower_mwh, wind_offshore_mwh, wind_onshore_mwh, photovoltaics_mwh,
            other_renewable_mwh
        ]::DECIMAL(18, 2)[]) AS renewable,
        list_sum([
            lignite_mwh, hard_coal_mwh, fossil_gas_mwh, nuclear_mwh, other_conventional_mwh
        ]::DECIMAL(18, 2)[]) AS conventional
    FROM generation_hours
)
SELECT * FROM {{totals_and_share}}
