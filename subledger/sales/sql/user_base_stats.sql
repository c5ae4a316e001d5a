WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now)
SELECT coalesce(status, '(none)') AS status, count(*) AS user_count,
    count(*) FILTER (created_at >= date_trunc('day', now)) AS new_today,
    count(*) FILTER (created_at >= now - INTERVAL 7 DAY) AS new_7d,
    count(*) FILTER (created_at >= now - INTERVAL 30 DAY) AS new_30d,
    count(*) FILTER (last_activity >= date_trunc('day', now)) AS seen_today,
    count(*) FILTER (last_activity >= now - INTERVAL 7 DAY) AS seen_7d,
    count(*) FILTER (last_activity >= now - INTERVAL 30 DAY) AS seen_30d,
    count(*) FILTER (id IN (SELECT user_id FROM subscriptions)) AS with_subscription,
    coalesce(sum(u.balance_kopeks), 0)::BIGINT AS balance_kopeks,
    coalesce(avg(u.balance_kopeks), 0) AS mean_balance_kopeks
FROM app_users u, clock GROUP BY 1
