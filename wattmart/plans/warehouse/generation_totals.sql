-- Totals and share of every generation row.
SELECT zone_id, interval_start_utc, total_renewable_mwh, total_generation_mwh, renewable_share_pct
FROM {{totalled_generation}}
