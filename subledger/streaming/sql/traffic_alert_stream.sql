WITH RECURSIVE readings AS (
    FROM traffic_samples WHERE metric = 'counter' AND byte_count IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY panel_uuid, ts ORDER BY byte_count DESC, node_uuid DESC NULLS LAST)
), violations AS (
    SELECT b.panel_uuid, 'spike' AS check_kind, b.ts, b.byte_count - a.byte_count AS byte_count, b.node_uuid
    FROM readings a JOIN readings b ON b.panel_uuid = a.panel_uuid AND b.ts = a.ts + INTERVAL 10 MINUTE
    WHERE b.byte_count - a.byte_count >= 5368709120
    UNION ALL
    SELECT panel_uuid, 'daily', date_trunc('day', ts) + INTERVAL 1 DAY, sum(byte_count)::BIGINT AS total,
        first(node_uuid ORDER BY ts DESC, node_uuid DESC) FILTER (node_uuid IS NOT NULL)
    FROM (SELECT DISTINCT * FROM traffic_samples WHERE metric = 'usage' AND byte_count > 0 AND panel_uuid IS NOT NULL)
    GROUP BY 1, 3
    HAVING total >= 53687091200
), screened AS (
    SELECT *,
        CASE WHEN lower(panel_uuid) IN (SELECT lower(panel_uuid) FROM app_users WHERE partner_status = 'approved')
                THEN 'exempt'
            WHEN node_uuid IN (SELECT node.uuid FROM shop_catalog WHERE kind = 'node' AND is_active IS NOT TRUE)
                THEN 'node_ignored' END AS excuse
    FROM violations
), queue AS (
    SELECT *, row_number() OVER (PARTITION BY panel_uuid ORDER BY ts, check_kind DESC) AS turn
    FROM screened WHERE excuse IS NULL
), judged(panel_uuid, turn, alerted, last_alert) AS (
    SELECT panel_uuid, turn, true, ts FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.panel_uuid, q.turn, ts > last_alert + INTERVAL 60 MINUTE AS due, if(due, ts, last_alert)
    FROM judged j JOIN queue q ON q.panel_uuid = j.panel_uuid AND q.turn = j.turn + 1
)
SELECT panel_uuid, check_kind, ts, byte_count, node_uuid, if(alerted, 'alerted', 'cooldown') AS outcome
FROM queue JOIN judged USING (panel_uuid, turn)
UNION ALL
FROM screened WHERE excuse IS NOT NULL
