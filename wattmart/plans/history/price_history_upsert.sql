-- The price history in which the last delivered valid price replaces all rows of its hour.
WITH delivered AS {{stream_price_export_upsert}}
SELECT zone_id, interval_start_utc, price_eur_mwh, NULL::BIGINT AS source_file_id,
    'kept' AS change_kind
FROM price_hours ANTI JOIN delivered USING (zone_id, interval_start_utc)
UNION ALL
SELECT zone_id, interval_start_utc, price_eur_mwh, source_file_id, coalesce(change_kind, 'added')
FROM delivered
LEFT JOIN (SELECT DISTINCT zone_id, interval_start_utc, 'replaced' AS change_kind FROM price_hours)
    USING (zone_id, interval_start_utc)
