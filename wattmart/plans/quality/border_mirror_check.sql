-- Reported exports against the neighbour's reported imports.
WITH flows AS {{flow_history_compaction}}, compared AS (
    SELECT here.zone_id AS exporter_id, there.zone_id AS importer_id, here.hour_utc,
        here.total_exports_mwh AS sent, there.total_imports_mwh AS received
    FROM flows AS here JOIN flows AS there
        ON here.zone_id = there.neighbor_id AND here.neighbor_id = there.zone_id
        AND here.hour_utc = there.hour_utc
)
SELECT exporter_id, importer_id, year(hour_utc)::INT AS year, month(hour_utc)::INT AS month,
    count(*) AS compared_hours, count(*) FILTER (sent <> received) AS mismatch_hours,
    sum(sent) AS sent_mwh, sum(received) AS received_mwh, max(abs(sent - received)) AS max_gap_mwh
FROM compared
WHERE exporter_id <> importer_id AND sent IS NOT NULL AND received IS NOT NULL
GROUP BY ALL
