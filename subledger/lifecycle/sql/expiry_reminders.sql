WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now),
daily_tariffs AS (SELECT id FROM shop_catalog WHERE kind = 'tariff' AND tariff.is_daily),
sent_notifications AS (
    SELECT row_id, user_id, subscription_id,
        j->>'notification_type' AS notification_type,
        try_cast(j->>'days_before' AS INTEGER) AS days_before
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'sent_notifications')
), live AS (
    SELECT s.*, u.status AS user_status, try_cast(notification_settings AS JSON) AS wishes, now,
        if(end_date <= now + INTERVAL 1 DAY, 1, 3) AS tightest
    FROM clock, subscriptions s JOIN app_users u ON u.id = s.user_id WHERE s.status = 'active' AND end_date > now
), due AS (
    SELECT id AS subscription_id, user_id, 'expiring' AS notification_type, tightest AS days_before FROM live s
    WHERE NOT is_trial AND NOT coalesce(s.tariff_id IN (FROM daily_tariffs), false) AND end_date <= now + INTERVAL 3 DAY
        AND try_cast(wishes->>'subscription_expiry_enabled' AS BOOLEAN) IS NOT FALSE
        AND tightest <= greatest(1, coalesce(try_cast(wishes->>'subscription_expiry_days' AS BIGINT), 3))
    UNION ALL
    SELECT id, user_id, 'trial_2h', NULL FROM live
    WHERE is_trial AND user_status = 'active' AND end_date <= now + INTERVAL 2 HOUR
)
SELECT * FROM due d
WHERE NOT EXISTS (
    FROM sent_notifications n
    WHERE n.subscription_id = d.subscription_id AND n.notification_type = d.notification_type
        AND n.days_before IS NOT DISTINCT FROM d.days_before)
