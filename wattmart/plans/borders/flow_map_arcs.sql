-- The arcs of the flow map.
SELECT nets.zone_id, neighbor_id, neighbor.zone_name AS neighbor_name,
    home.latitude AS from_latitude, home.longitude AS from_longitude,
    neighbor.latitude AS to_latitude, neighbor.longitude AS to_longitude, avg_net_flow_mwh,
    if(avg_net_flow_mwh > 0, '#74C476', '#EF6548') AS color,
    greatest(1, 10 * abs(avg_net_flow_mwh)
        / nullif(max(abs(avg_net_flow_mwh)) OVER (PARTITION BY nets.zone_id), 0)) AS line_width,
    neighbor_name || ': ' || round_even(avg_net_flow_mwh, 0)::BIGINT || ' MWh' AS label
FROM {{average_net_flows}} AS nets
JOIN market_zones AS home ON home.zone_id = nets.zone_id
JOIN market_zones AS neighbor ON neighbor.zone_id = neighbor_id
WHERE avg_net_flow_mwh IS NOT NULL
QUALIFY from_latitude + from_longitude + to_latitude + to_longitude IS NOT NULL
