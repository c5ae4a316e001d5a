WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), spend AS (
    SELECT user_id, count(*) AS purchases, sum(abs(amount_kopeks)) AS kopeks
    FROM ledger_entries WHERE is_completed AND entry_type = 'subscription_payment' GROUP BY user_id
), figures AS (
    SELECT u.id AS user_id,
        (SELECT coalesce(max(traffic_used_gb), 0) FROM subscriptions s WHERE s.user_id = u.id) AS traffic_used_gb,
        coalesce(kopeks, 0)::BIGINT AS spend_kopeks, coalesce(purchases, 0) AS purchases,
        (SELECT count(*) FROM ledger_entries l WHERE l.user_id = u.id) AS ledger_entries,
        balance_kopeks, last_activity, created_at,
        floor((epoch_us(now) - epoch_us(created_at)) / 86400e6)::INTEGER AS age_days
    FROM clock, app_users u LEFT JOIN spend ON spend.user_id = u.id
)
SELECT *, row_number() OVER (ORDER BY traffic_used_gb DESC, created_at DESC NULLS LAST, user_id) AS place FROM figures
