WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), members AS (
    SELECT 'new_today' AS segment, id AS user_id FROM app_users WHERE created_at >= '2024-01-30'
    UNION SELECT 'new_7d', id FROM app_users, clock WHERE created_at >= now - INTERVAL 7 DAY
    UNION SELECT 'new_30d', id FROM app_users, clock WHERE created_at >= now - INTERVAL 30 DAY
    UNION SELECT 'seen_today', id FROM app_users WHERE last_activity >= '2024-01-30'
    UNION SELECT 'inactive_7d', id FROM app_users, clock WHERE last_activity < now - INTERVAL 7 DAY
    UNION SELECT if(is_trial, 'trial', 'paid') || '_zero_traffic', user_id FROM subscriptions, clock
        WHERE is_trial IS NOT NULL AND status = 'active' AND end_date > now AND (traffic_used_gb > 0) IS NOT TRUE
)
SELECT * FROM members WHERE user_id IN (SELECT id FROM app_users WHERE status = 'active')
