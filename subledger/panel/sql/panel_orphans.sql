WITH listing AS (
    SELECT try_cast(try_cast(payload AS JSON)->>'telegramId' AS BIGINT) AS chat,
        try_cast(payload AS JSON)->>'uuid' AS uuid
    FROM panel_feed WHERE event_name = 'listing'
), chats AS (
    SELECT chat FROM listing WHERE chat IS NOT NULL
)
SELECT s.id AS subscription_id, user_id, telegram_id, s.status AS previous_status
FROM subscriptions s JOIN app_users u ON u.id = s.user_id
WHERE (s.status IN ('disabled', 'limited')) IS NOT TRUE AND telegram_id NOT IN (FROM chats) AND EXISTS (FROM chats)
    AND NOT EXISTS (FROM listing WHERE uuid = s.panel_uuid)
