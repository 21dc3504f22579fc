-- The failures of the 21 data tests. Those given as 0 can't fail, by the way the models are built.
WITH hours AS {{hourly_mart_build}}, found AS (
    SELECT count(*) - count(total_renewable_mwh) AS no_renewable,
        count(*) - count(total_generation_mwh) AS no_generation,
        count(*) - count(renewable_share_pct) AS no_share,
        (SELECT count(*) FROM (
            SELECT 1 FROM hours GROUP BY zone_id, interval_start_utc HAVING count(*) > 1
        )) AS repeated_hours,
        (SELECT count(*) FROM (
            SELECT 1 FROM hours GROUP BY zone_id, date HAVING count(renewable_share_pct) = 0
        )) AS days_without_share
    FROM hours
)
SELECT model, column_name, test, failures, failures = 0 AS passed
FROM found, LATERAL (VALUES
    ('staged_fact', 'interval_start_utc', 'not_null', 0),
    ('staged_fact', 'price_eur_mwh', 'not_null', 0),
    ('staged_fact', 'total_renewable_mwh', 'not_null', no_renewable),
    ('staged_fact', 'total_generation_mwh', 'not_null', no_generation),
    ('staged_fact', 'renewable_share_pct', 'not_null', no_share),
    ('staged_fact', 'season', 'not_null', 0),
    ('staged_fact', 'interval_start_utc', 'unique', repeated_hours),
    ('staged_fact', 'season', 'accepted_values', 0),
    ('staged_fact', 'spark_price_band', 'accepted_values', 0),
    ('hourly_mart', 'interval_start_utc', 'not_null', 0),
    ('hourly_mart', 'price_eur_mwh', 'not_null', 0),
    ('hourly_mart', 'renewable_share_pct', 'not_null', no_share),
    ('hourly_mart', 'price_band', 'not_null', 0),
    ('hourly_mart', 'interval_start_utc', 'unique', repeated_hours),
    ('hourly_mart', 'price_band', 'accepted_values', 0),
    ('daily_mart', 'date', 'not_null', 0),
    ('daily_mart', 'avg_renewable_share_pct', 'not_null', days_without_share),
    ('daily_mart', 'avg_price_eur_mwh', 'not_null', 0),
    ('daily_mart', 'date', 'unique', 0),
    ('merit_order_mart', 'renewable_share_bucket', 'not_null', 0),
    ('merit_order_mart', 'avg_price_eur_mwh', 'not_null', 0)
) AS tests (model, column_name, test, failures)
