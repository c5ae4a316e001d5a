WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now),
daily_tariffs AS (SELECT id FROM shop_catalog WHERE kind = 'tariff' AND tariff.is_daily)
SELECT s.id AS subscription_id, user_id,
    CASE WHEN end_date > now THEN 'expiring' WHEN last_webhook_update_at > now - INTERVAL 60 SECOND THEN 'held'
        ELSE 'expired' END AS outcome,
    if(outcome = 'expired', 'expired', 'active') AS status,
    greatest(0, (epoch_us(end_date) - epoch_us(now)) // 86400000000)::INTEGER AS days_left
FROM clock, subscriptions s JOIN app_users u ON u.id = s.user_id
WHERE s.status = 'active' AND u.status = 'active' AND end_date <= now + INTERVAL 3 DAY
    AND NOT (coalesce(s.tariff_id IN (FROM daily_tariffs), false) AND NOT is_daily_paused)
