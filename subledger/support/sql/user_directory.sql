WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), spend AS (
    SELECT user_id, count(*) AS purchases, sum(abs(amount_kopeks)) AS kopeks
    FROM ledger_entries WHERE is_completed AND entry_type = 'subscription_payment' GROUP BY user_id
), main AS (
    FROM subscriptions
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id
        ORDER BY list_position(['active', 'trial'], status) NULLS LAST, end_date DESC, created_at DESC NULLS LAST,
            id DESC)
)
SELECT u.id AS user_id,
    row_number() OVER (ORDER BY coalesce(kopeks, 0) DESC, u.created_at DESC NULLS LAST, u.id) AS spend_rank,
    coalesce(purchases, 0) AS purchases, coalesce(kopeks, 0)::BIGINT AS spend_kopeks,
    floor((epoch_us(now) - epoch_us(last_activity)) / 86400e6)::INTEGER AS idle_days, s.id AS subscription_id,
    if(s.status IN ('active', 'trial') AND end_date <= now, 'expired', s.status) AS effective_status,
    if(end_date < now, 0, (epoch_us(end_date) - epoch_us(now)) // 86400000000)::INTEGER AS days_left,
    CASE WHEN s.id IS NULL THEN NULL WHEN coalesce(traffic_limit_gb, 0) = 0 THEN 0
        ELSE least(100, 100 * coalesce(traffic_used_gb, 0) / traffic_limit_gb) END AS quota_percent
FROM clock, app_users u LEFT JOIN spend ON spend.user_id = u.id LEFT JOIN main s ON s.user_id = u.id
