-- The outcome of every history row, with the totals of what is released.
WITH ranked AS (
    SELECT 'generation_hours' AS table_name, zone_id, interval_start_utc AS hour,
        renewable_share_pct IS NOT NULL AS is_valid, total_generation_mwh AS plus, 0 AS minus,
        row_number() OVER (
            PARTITION BY zone_id, interval_start_utc
            ORDER BY loaded_at DESC, biomass_mwh DESC, hydropower_mwh DESC, wind_offshore_mwh DESC,
                wind_onshore_mwh DESC, photovoltaics_mwh DESC, other_renewable_mwh DESC,
                lignite_mwh DESC, hard_coal_mwh DESC, fossil_gas_mwh DESC, nuclear_mwh DESC,
                other_conventional_mwh DESC, pumped_storage_mwh DESC
        ) AS place
    FROM {{totalled_generation}}
    UNION ALL
    SELECT 'price_hours', zone_id, interval_start_utc, (price_eur_mwh > -500) IS TRUE,
        price_eur_mwh, 0,
        row_number() OVER (
            PARTITION BY zone_id, interval_start_utc ORDER BY loaded_at DESC, price_eur_mwh DESC
        )
    FROM price_hours
    UNION ALL
    SELECT 'flow_hours', zone_id, timezone('UTC', hour_utc), true, total_exports_mwh,
        total_imports_mwh,
        row_number() OVER (
            PARTITION BY zone_id, neighbor_id, hour_utc
            ORDER BY loaded_at DESC, total_exports_mwh DESC, total_imports_mwh DESC
        )
    FROM flow_hours
),
judged AS (
    SELECT *,
        CASE
            WHEN hour IS NULL THEN 'no_time'
            WHEN place > 1 THEN 'superseded'
            WHEN NOT is_valid THEN 'invalid'
            WHEN count(*) FILTER (place = 1 AND is_valid AND table_name != 'flow_hours')
                OVER (PARTITION BY zone_id, hour) < 2 THEN 'unmatched'
            ELSE 'released'
        END AS outcome
    FROM ranked
)
SELECT table_name, zone_id, outcome, sum(row_count)::BIGINT AS row_count,
    sum(amount) FILTER (outcome = 'released') AS control_total
FROM (
    SELECT table_name, zone_id, outcome, hour, count(*) AS row_count,
        sum(plus) - sum(minus) AS amount
    FROM judged
    GROUP BY ALL
)
GROUP BY ALL
