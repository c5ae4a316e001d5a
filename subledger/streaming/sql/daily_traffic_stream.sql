WITH usage AS (SELECT DISTINCT * FROM traffic_samples WHERE metric = 'usage' AND byte_count > 0)
SELECT panel_uuid, ts::DATE AS usage_date, sum(byte_count)::BIGINT AS total_bytes,
    count(DISTINCT node_uuid) AS node_count,
    first(node_uuid ORDER BY ts DESC, node_uuid DESC) FILTER (node_uuid IS NOT NULL) AS last_node_uuid
FROM usage WHERE panel_uuid IS NOT NULL
GROUP BY ALL
HAVING total_bytes >= 53687091200
