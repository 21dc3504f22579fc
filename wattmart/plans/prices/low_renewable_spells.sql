-- The runs of six or more hours below a share of 25%.
WITH low AS (
    SELECT zone_id, interval_start_utc AS start, avg(renewable_share_pct) AS share,
        avg(price_eur_mwh) AS price, any_value(net_flow_mwh) AS net
    FROM {{market_fact_build}}
    WHERE renewable_share_pct IS NOT NULL
    GROUP BY ALL
    HAVING bool_and(renewable_share_pct < 25)
)
SELECT zone_id, min(start) AS start_utc, max(start) + INTERVAL 1 HOUR AS end_utc, count(*) AS hour_count,
    avg(share) AS avg_renewable_share_pct, avg(price) AS avg_price_eur_mwh, max(price) AS max_price_eur_mwh,
    sum(net) AS net_flow_mwh, count(*) FILTER (net < 0) AS importer_hours
FROM (SELECT *, start - to_hours(row_number() OVER (PARTITION BY zone_id ORDER BY start)) AS run FROM low)
GROUP BY zone_id, run
HAVING hour_count >= 6
