-- Expected, extra, repeated and missing columns of every export.
WITH found AS {{export_columns}}, expected AS (
    SELECT feed, file_id, true AS is_expected, unnest(['start_date', 'end_date'] || CASE feed
        WHEN 'price' THEN ['home_zone_eur_mwh']
        ELSE [
            'biomass_mwh', 'hydropower_mwh', 'wind_offshore_mwh', 'wind_onshore_mwh',
            'photovoltaics_mwh', 'other_renewable_mwh', 'lignite_mwh', 'hard_coal_mwh',
            'fossil_gas_mwh', 'nuclear_mwh', 'other_conventional_mwh'
        ] END) AS column_name
    FROM {{export_texts}}
)
SELECT feed, file_id, coalesce(column_no, 0) AS column_no, column_name, raw_header,
    CASE WHEN column_no IS NULL THEN 'missing' WHEN NOT is_first THEN 'repeated'
        WHEN is_expected THEN 'expected' ELSE 'extra' END AS status
FROM found FULL JOIN expected USING (feed, file_id, column_name)
