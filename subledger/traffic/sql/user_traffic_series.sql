WITH usage AS (SELECT DISTINCT * FROM traffic_samples WHERE metric = 'usage' AND byte_count > 0), owners AS (
    SELECT panel_uuid, min(user_id) AS user_id
    FROM (SELECT panel_uuid, user_id FROM subscriptions UNION ALL SELECT panel_uuid, id FROM app_users)
    WHERE user_id IN (SELECT id FROM app_users) GROUP BY panel_uuid
), daily AS (
    SELECT user_id, node_uuid, usage_date, sum(if(ts::DATE = usage_date, byte_count, 0))::BIGINT AS bytes
    FROM usage JOIN owners USING (panel_uuid), (SELECT DATE '2024-01-24' + unnest(range(7))::INTEGER AS usage_date)
    WHERE node_uuid IS NOT NULL GROUP BY user_id, node_uuid, usage_date
)
SELECT user_id, node_uuid, sum(bytes)::BIGINT AS total_bytes, list(bytes ORDER BY usage_date) AS daily_bytes
FROM daily GROUP BY user_id, node_uuid HAVING total_bytes > 0
