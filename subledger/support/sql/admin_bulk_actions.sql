WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), main AS (
    FROM subscriptions
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id
        ORDER BY list_position(['active', 'trial'], status) NULLS LAST, end_date DESC, created_at DESC NULLS LAST,
            id DESC)
)
SELECT u.id AS user_id, 'activate' AS action,
    CASE WHEN s.id IS NULL THEN 'no_subscription'
        WHEN s.tariff_id IN (SELECT id FROM shop_catalog WHERE kind = 'tariff') AND EXISTS (
            FROM subscriptions other
            WHERE other.user_id = u.id AND other.tariff_id = s.tariff_id AND other.id != s.id
                AND other.status IN ('active', 'trial', 'limited')) THEN 'tariff_clash'
        ELSE 'applied' END AS outcome,
    s.id AS subscription_id
FROM app_users u LEFT JOIN main s ON s.user_id = u.id
WHERE u.status = 'active'
    AND u.id NOT IN (SELECT user_id FROM subscriptions, clock WHERE status = 'active' AND end_date > now)
