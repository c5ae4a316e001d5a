WITH RECURSIVE walks(below, above, steps) AS (
    SELECT id, id, 0 FROM app_users
    UNION ALL
    SELECT below, inviter.id, steps + 1
    FROM walks JOIN app_users u ON u.id = above JOIN app_users inviter ON inviter.id = u.referred_by_id
    WHERE steps < 50
), members AS (
    FROM (
        SELECT below AS centre_id, above AS member_id, if(steps = 0, 'self', 'ancestor') AS relation, steps FROM walks
        UNION ALL
        SELECT above, below, 'descendant', steps FROM walks
    )
    WHERE centre_id IN (SELECT id FROM app_users WHERE partner_status = 'approved')
    QUALIFY 1 = row_number() OVER (PARTITION BY centre_id, member_id ORDER BY relation = 'descendant', steps)
), latest AS (
    FROM subscriptions QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY end_date DESC, id DESC)
)
SELECT m.centre_id, m.member_id, m.relation, m.steps AS distance, inviter.member_id AS referrer_id,
    s.id AS subscription_id,
    CASE is_trial WHEN true THEN 'trial_' WHEN false THEN 'paid_' END || if(
        end_date <= TIMESTAMPTZ '2024-01-30 23:59:59+00' OR s.status IN ('disabled', 'pending', 'expired', 'limited'),
        'expired', 'active') AS subscription_state
FROM members m
JOIN app_users u ON u.id = m.member_id
LEFT JOIN members inviter ON inviter.centre_id = m.centre_id AND inviter.member_id = u.referred_by_id
LEFT JOIN latest s ON s.user_id = m.member_id
