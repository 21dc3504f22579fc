-- Typed generation rows with totals and renewable share.
WITH per_line AS (
    SELECT file_id, line_no, map(list(column_name), list(number)) AS numbers,
        sum(number::DECIMAL(24, 6)) FILTER (column_name IN (
            'biomass_mwh', 'hydropower_mwh', 'wind_offshore_mwh', 'wind_onshore_mwh',
            'photovoltaics_mwh', 'other_renewable_mwh'
        )) AS renewable,
        sum(number::DECIMAL(24, 6)) FILTER (column_name IN (
            'lignite_mwh', 'hard_coal_mwh', 'fossil_gas_mwh', 'nuclear_mwh', 'other_conventional_mwh'
        )) AS conventional
    FROM {{export_cells}}
    WHERE feed = 'generation'
    GROUP BY ALL
), sums AS (
    SELECT file_id, line_no, zone_id, start_time AS interval_start_utc,
        numbers['biomass_mwh'] AS biomass_mwh,
        numbers['hydropower_mwh'] AS hydropower_mwh,
        numbers['wind_offshore_mwh'] AS wind_offshore_mwh,
        numbers['wind_onshore_mwh'] AS wind_onshore_mwh,
        numbers['photovoltaics_mwh'] AS photovoltaics_mwh,
        numbers['other_renewable_mwh'] AS other_renewable_mwh,
        numbers['lignite_mwh'] AS lignite_mwh,
        numbers['hard_coal_mwh'] AS hard_coal_mwh,
        numbers['fossil_gas_mwh'] AS fossil_gas_mwh,
        numbers['nuclear_mwh'] AS nuclear_mwh,
        numbers['other_conventional_mwh'] AS other_conventional_mwh,
        numbers['pumped_storage_mwh'] AS pumped_storage_mwh,
        renewable, conventional
    FROM {{export_lines}} LEFT JOIN per_line USING (file_id, line_no)
    WHERE feed = 'generation' AND reason IS NULL
)
SELECT * FROM {{totals_and_share}}
