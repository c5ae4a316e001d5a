WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), gateways AS (
    SELECT unnest(['telegram_stars', 'tribute', 'yookassa', 'cryptobot', 'heleket', 'mulenpay', 'pal24', 'wata',
        'platega', 'cloudpayments', 'freekassa', 'kassa_ai', 'riopay', 'severpay'])
), people AS (
    SELECT count(*) AS total_users, count(*) FILTER (has_had_paid_subscription) AS payers FROM app_users
), active AS (
    SELECT count(*) AS active_users, count(*) FILTER (created_at >= now - INTERVAL 30 DAY) AS new_users_30d,
        count(*) FILTER (last_activity >= now - INTERVAL 30 DAY) AS seen_30d,
        coalesce(sum(balance_kopeks), 0)::BIGINT AS balance_kopeks
    FROM app_users, clock WHERE status = 'active'
), plans AS (
    SELECT count(*) AS total_subscriptions, count(*) FILTER (status = 'active') AS active_subscriptions,
        count(*) FILTER (status = 'active' AND is_trial) AS trial_subscriptions, count(DISTINCT user_id) AS subscribers
    FROM subscriptions
), income AS (
    SELECT coalesce(sum(abs(amount_kopeks)) FILTER (created_at >= date_trunc('day', now)), 0)::BIGINT AS income_today,
        coalesce(sum(abs(amount_kopeks)) FILTER (created_at >= date_trunc('month', now)), 0)::BIGINT AS income_month,
        coalesce(sum(abs(amount_kopeks)), 0)::BIGINT AS income_total
    FROM ledger_entries, clock
    WHERE is_completed AND entry_type IN ('deposit', 'subscription_payment') AND payment_method IN (FROM gateways)
)
SELECT total_users, active_users, total_users - active_users AS blocked_users, new_users_30d, seen_30d, balance_kopeks,
    total_subscriptions, active_subscriptions, trial_subscriptions,
    if(subscribers = 0, 0, 100 * payers / subscribers) AS conversion_percent,
    income.*, if(active_users = 0, 0, income_month / active_users) AS arpu_kopeks
FROM people, active, plans, income
