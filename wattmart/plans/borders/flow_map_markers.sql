-- The markers on each reporting zone's map.
SELECT places.zone_id, place_id, latitude, longitude, place_id = places.zone_id AS is_home,
    if(is_home, 14, 8) AS marker_size, if(is_home, zone_code, zone_name) AS label
FROM (
    SELECT zone_id, neighbor_id AS place_id FROM zone_borders
    UNION SELECT zone_id, zone_id FROM zone_borders
) AS places
JOIN market_zones ON market_zones.zone_id = place_id
WHERE places.zone_id IN (SELECT zone_id FROM flow_hours) AND latitude + longitude IS NOT NULL
