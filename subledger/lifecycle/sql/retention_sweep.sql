WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), discount_offers AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'is_active' AS BOOLEAN) AS is_active,
        try_cast(j->>'expires_at' AS TIMESTAMPTZ) AS expires_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'discount_offers')
)
SELECT 'end_offer' AS action, row_id AS record_id, user_id, expires_at AS ended_at
FROM discount_offers, clock WHERE is_active AND expires_at < now
UNION ALL
SELECT 'clear_discount', id, id, promo_offer_discount_expires_at
FROM app_users, clock WHERE promo_offer_discount_percent > 0 AND promo_offer_discount_expires_at <= now
UNION ALL
SELECT 'drop_trial', s.id, user_id, end_date
FROM clock, subscriptions s JOIN app_users u ON u.id = user_id
WHERE is_trial AND end_date <= now AND NOT has_had_paid_subscription
