WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), spend AS (
    SELECT user_id, count(*) AS purchases, sum(abs(amount_kopeks)) AS kopeks
    FROM ledger_entries WHERE is_completed AND entry_type = 'subscription_payment' GROUP BY user_id
)
SELECT t.id AS tariff_id, count(s.id) AS total_subscriptions,
    count(*) FILTER (s.status = 'active') AS active_subscriptions, count(*) FILTER (is_trial) AS trial_subscriptions,
    count(DISTINCT s.user_id) FILTER (s.status = 'active') AS active_users,
    count(*) FILTER (NOT is_trial AND created_at >= date_trunc('day', now)) AS sold_today,
    count(*) FILTER (NOT is_trial AND created_at >= now - INTERVAL 7 DAY) AS sold_7d,
    count(*) FILTER (NOT is_trial AND created_at >= now - INTERVAL 30 DAY) AS sold_30d,
    (SELECT coalesce(sum(kopeks), 0)::BIGINT FROM spend
        WHERE user_id IN (SELECT user_id FROM subscriptions WHERE tariff_id = t.id)) AS subscriber_spend_kopeks
FROM clock, shop_catalog t LEFT JOIN subscriptions s ON s.tariff_id = t.id
WHERE t.kind = 'tariff'
GROUP BY t.id
