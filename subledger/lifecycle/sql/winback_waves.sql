WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now),
daily_tariffs AS (SELECT id FROM shop_catalog WHERE kind = 'tariff' AND tariff.is_daily),
sent_notifications AS (
    SELECT row_id, user_id, subscription_id,
        j->>'notification_type' AS notification_type
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'sent_notifications')
), discount_offers AS (
    SELECT row_id, user_id, subscription_id,
        j->>'notification_type' AS notification_type,
        try_cast(j->>'is_active' AS BOOLEAN) AS is_active,
        try_cast(j->>'claimed_at' AS TIMESTAMPTZ) AS claimed_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'discount_offers')
), waves(wave, first_day, day_after, discount) AS (
    VALUES ('expired_1d', 1, 2, NULL), ('expired_discount_wave2', 2, 4, 10), ('expired_discount_wave3', 5, 6, 20)
)
SELECT s.id AS subscription_id, s.user_id, wave AS notification_type, discount AS discount_percent,
    if(discount > 0, now + INTERVAL 24 HOUR, NULL) AS offer_expires_at,
    CASE WHEN discount IS NULL THEN NULL
        WHEN EXISTS (FROM discount_offers o
            WHERE o.subscription_id = s.id AND o.notification_type = wave AND is_active AND claimed_at IS NULL)
                THEN 'refreshed'
        ELSE 'created' END AS offer_action
FROM clock, waves, subscriptions s
WHERE NOT is_trial AND NOT coalesce(s.tariff_id IN (FROM daily_tariffs), false)
    AND s.user_id IN (SELECT id FROM app_users)
    AND now >= end_date + to_days(first_day) AND now < end_date + to_days(day_after)
    AND NOT EXISTS (FROM sent_notifications n WHERE n.subscription_id = s.id AND n.notification_type = wave)
