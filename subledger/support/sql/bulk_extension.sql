WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), extended AS (
    SELECT s.id AS subscription_id, user_id, 'extended' AS outcome,
        if(s.status IN ('expired', 'disabled', 'limited', 'trial'), 'active', s.status) AS status,
        greatest(end_date, now) + INTERVAL 7 DAY AS end_date
    FROM clock, subscriptions s JOIN app_users u ON u.id = user_id WHERE NOT is_trial AND u.status = 'active'
)
SELECT * FROM extended
UNION ALL
SELECT id, user_id, 'trial_disabled', 'disabled', end_date FROM subscriptions
WHERE is_trial AND status IN ('active', 'trial') AND user_id IN (SELECT user_id FROM extended)
