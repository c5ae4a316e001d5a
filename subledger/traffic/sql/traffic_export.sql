WITH usage AS (SELECT DISTINCT * FROM traffic_samples WHERE metric = 'usage' AND byte_count > 0), spend AS (
    SELECT user_id, count(*) AS purchases, sum(abs(amount_kopeks)) AS kopeks
    FROM ledger_entries WHERE is_completed AND entry_type = 'subscription_payment' GROUP BY user_id
), owners AS (
    SELECT panel_uuid, min(user_id) AS user_id
    FROM (SELECT panel_uuid, user_id FROM subscriptions UNION ALL SELECT panel_uuid, id FROM app_users)
    WHERE panel_uuid IS NOT NULL AND user_id IN (SELECT id FROM app_users) GROUP BY panel_uuid
), per_node AS (
    SELECT user_id, node_uuid, sum(byte_count) AS bytes FROM usage JOIN owners USING (panel_uuid)
    WHERE node_uuid IS NOT NULL AND ts::DATE BETWEEN '2024-01-01' AND '2024-01-30' GROUP BY ALL
)
SELECT user_id, coalesce(sum(bytes), 0)::BIGINT AS total_bytes, count(node_uuid) AS node_count,
    coalesce(max(bytes), 0)::BIGINT AS top_node_bytes, coalesce(max(kopeks), 0)::BIGINT AS spend_kopeks,
    greatest(total_bytes / 2 ** 30 / 30 / 10, top_node_bytes / 2 ** 30 / 30 / 6) AS risk_ratio,
    CASE WHEN risk_ratio < 0.5 THEN 'low' WHEN risk_ratio < 0.8 THEN 'medium' WHEN risk_ratio < 1.2 THEN 'high'
        ELSE 'critical' END AS risk_level
FROM (SELECT DISTINCT user_id FROM owners) LEFT JOIN per_node USING (user_id) LEFT JOIN spend USING (user_id)
GROUP BY user_id
