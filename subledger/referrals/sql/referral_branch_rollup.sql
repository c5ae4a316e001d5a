WITH RECURSIVE walks(user_id, reached, steps) AS (
    SELECT id, id, 0 FROM app_users
    UNION ALL
    SELECT w.user_id, inviter.id, w.steps + 1
    FROM walks w JOIN app_users u ON u.id = w.reached JOIN app_users inviter ON inviter.id = u.referred_by_id
    WHERE w.steps < 50
), spend AS (
    SELECT user_id, count(*) AS purchases, sum(abs(amount_kopeks)) AS kopeks
    FROM ledger_entries WHERE is_completed AND entry_type = 'subscription_payment' GROUP BY user_id
), below AS (
    SELECT reached, user_id, min(steps) AS steps FROM walks WHERE steps > 0 GROUP BY ALL
)
SELECT u.id AS user_id, count(below.user_id) AS branch_users, coalesce(max(steps), 0) AS branch_depth,
    coalesce(sum(kopeks), 0)::BIGINT AS branch_spend_kopeks
FROM app_users u LEFT JOIN below ON reached = u.id LEFT JOIN spend ON spend.user_id = below.user_id
GROUP BY u.id
