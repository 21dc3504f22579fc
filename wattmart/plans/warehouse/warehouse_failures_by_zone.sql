-- Each zone's failures of those data tests that the input is able to fail.
WITH hours AS (
    SELECT *, count(*) OVER (PARTITION BY zone_id, interval_start_utc) AS copies,
        count(renewable_share_pct) OVER (PARTITION BY zone_id, date) AS shares_that_day
    FROM {{hourly_mart_build}}
), found AS (
    SELECT zone_id, count(*) - count(total_renewable_mwh) AS no_renewable,
        count(*) - count(total_generation_mwh) AS no_generation,
        count(*) - count(renewable_share_pct) AS no_share,
        count(DISTINCT interval_start_utc) FILTER (copies > 1) AS repeated_hours,
        count(DISTINCT date) FILTER (shares_that_day = 0) AS days_without_share
    FROM hours
    GROUP BY zone_id
)
SELECT model, zone_id, column_name, test, failures
FROM found, LATERAL (VALUES
    ('staged_fact', 'total_renewable_mwh', 'not_null', no_renewable),
    ('staged_fact', 'total_generation_mwh', 'not_null', no_generation),
    ('staged_fact', 'renewable_share_pct', 'not_null', no_share),
    ('staged_fact', 'interval_start_utc', 'unique', repeated_hours),
    ('hourly_mart', 'renewable_share_pct', 'not_null', no_share),
    ('hourly_mart', 'interval_start_utc', 'unique', repeated_hours),
    ('daily_mart', 'avg_renewable_share_pct', 'not_null', days_without_share)
) AS tests (model, column_name, test, failures)
WHERE failures > 0
