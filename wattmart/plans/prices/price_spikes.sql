-- The prices more than three deviations off their preceding week.
SELECT *, count(*) OVER before AS baseline_hours,
    avg(price_eur_mwh) OVER before AS baseline_avg_eur_mwh,
    stddev_samp(price_eur_mwh) OVER before AS baseline_stddev,
    (price_eur_mwh - baseline_avg_eur_mwh) / nullif(baseline_stddev, 0) AS z_score
FROM {{current_prices}}
WINDOW before AS (
    PARTITION BY zone_id ORDER BY interval_start_utc
    RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
QUALIFY baseline_hours >= 24 AND min(price_eur_mwh) OVER before < max(price_eur_mwh) OVER before
    AND abs(z_score) > 3
