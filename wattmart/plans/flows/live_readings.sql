-- The live feed with UTC wall times, NaN as null, and each amount on its side.
SELECT zone_id, neighbor_id, direction, received_at,
    timezone('UTC', timestamp_utc) AS time_utc,
    date_trunc('hour', time_utc) AS hour_utc,
    epoch_us(received_at) - epoch_us(timestamp_utc) > 48 * 3600e6 AS is_late,
    if(isnan(flow_mwh), NULL, flow_mwh) AS amount,
    if(direction ^@ 'HOME_to_', amount, NULL) AS exported,
    if(direction ^@ 'HOME_to_', NULL, amount) AS imported
FROM flow_readings
