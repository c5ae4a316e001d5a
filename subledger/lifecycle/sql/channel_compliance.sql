WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), channel_members AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'channel_id' AS BIGINT) AS channel_id,
        try_cast(j->>'is_member' AS BOOLEAN) AS is_member
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'channel_members')
), latest AS (
    FROM channel_members QUALIFY row_id = max(row_id) OVER (PARTITION BY user_id, channel_id)
), absences AS (
    SELECT u.id AS user_id, count(*) FILTER (is_member IS NOT TRUE)::INTEGER AS channels_left,
        bool_or(is_member IS NOT TRUE AND c.channel.disable_trial_on_leave) AS loses_trial,
        bool_or(is_member IS NOT TRUE AND c.channel.disable_paid_on_leave) AS loses_paid
    FROM app_users u JOIN shop_catalog c ON c.kind = 'channel' AND c.is_active
    LEFT JOIN latest m ON m.user_id = u.id AND m.channel_id = c.id
    WHERE u.status = 'active' AND telegram_id IS NOT NULL
    GROUP BY u.id
)
SELECT id AS subscription_id, user_id,
    CASE WHEN status = 'active' AND if(is_trial, loses_trial, loses_paid) THEN 'disable'
        WHEN traffic_limit_gb > 0 AND traffic_used_gb >= traffic_limit_gb THEN NULL
        WHEN last_webhook_update_at >= updated_at - INTERVAL 10 SECOND THEN NULL
        WHEN status = 'disabled' AND channels_left = 0 THEN 'restore' END AS action,
    channels_left
FROM clock, subscriptions JOIN absences USING (user_id)
WHERE end_date > now AND (last_webhook_update_at > now - INTERVAL 60 SECOND) IS NOT TRUE AND action IS NOT NULL
