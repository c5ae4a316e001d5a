WITH usage AS (SELECT DISTINCT * FROM traffic_samples WHERE metric = 'usage' AND byte_count > 0), calendar AS (
    SELECT id, node.uuid, DATE '2024-01-24' + unnest(range(7))::INTEGER AS usage_date,
        CASE WHEN is_active IS NOT TRUE THEN 'disabled' WHEN node.is_connected THEN 'online' ELSE 'offline' END AS state
    FROM shop_catalog WHERE kind = 'node'
), daily AS (
    SELECT id, state, usage_date, coalesce(sum(byte_count), 0)::BIGINT AS bytes, list(panel_uuid) AS seen
    FROM calendar LEFT JOIN usage ON node_uuid = uuid AND ts::DATE = usage_date GROUP BY ALL
)
SELECT id AS node_id, row_number() OVER (ORDER BY sum(bytes) DESC, id)::INTEGER AS place, state,
    sum(bytes)::BIGINT AS total_bytes, list(bytes ORDER BY usage_date) AS daily_bytes,
    list_unique(flatten(list(seen)))::BIGINT AS accounts
FROM daily GROUP BY id, state
