-- Each run's requests by day, neighbour and direction.
WITH days AS (
    SELECT run_id, zone_id, from_day + unnest(range(to_day - from_day))::INT AS request_day
    FROM {{run_ranges}}
), requests AS (
    SELECT *, unnest([true, false]) AS is_export
    FROM days JOIN (SELECT DISTINCT * FROM zone_borders) USING (zone_id)
)
SELECT run_id, neighbor_id, request_day, is_export, requests.zone_id,
    if(is_export, 'HOME_to_' || neighbor.zone_code, neighbor.zone_code || '_to_HOME') AS direction,
    if(is_export, home.area_code, neighbor.area_code) AS in_domain,
    if(is_export, neighbor.area_code, home.area_code) AS out_domain,
    strftime(request_day, '%Y%m%d0000') AS period_start,
    strftime(request_day + 1, '%Y%m%d0000') AS period_end
FROM requests
JOIN market_zones AS home ON home.zone_id = requests.zone_id
JOIN market_zones AS neighbor ON neighbor.zone_id = neighbor_id
