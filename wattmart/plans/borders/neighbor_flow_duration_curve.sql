-- The duration curve of the net flow towards each neighbour.
WITH sorted AS (
    SELECT neighbor_id, list(net ORDER BY net DESC) AS nets
    FROM (SELECT neighbor_id, total_exports_mwh - total_imports_mwh AS net FROM {{flow_history_compaction}})
    WHERE net IS NOT NULL
    GROUP BY ALL
)
SELECT neighbor_id, unnest(range(101))::INT AS duration_pct, len(nets) AS row_count,
    unnest([nets[greatest(1, (pct * len(nets) + 99) // 100)] FOR pct IN range(101)]) AS net_flow_mwh
FROM sorted
