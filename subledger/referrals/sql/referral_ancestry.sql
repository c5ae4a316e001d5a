WITH RECURSIVE walks(user_id, reached, steps) AS (
    SELECT id, id, 0 FROM app_users
    UNION ALL
    SELECT w.user_id, inviter.id, w.steps + 1
    FROM walks w JOIN app_users u ON u.id = w.reached JOIN app_users inviter ON inviter.id = u.referred_by_id
    WHERE w.steps < 50
), roots AS (
    SELECT id FROM app_users u WHERE NOT EXISTS (FROM app_users inviter WHERE inviter.id = u.referred_by_id)
)
SELECT user_id, (count(DISTINCT reached) - 1)::INTEGER AS ancestors, max(roots.id) AS root_id,
    CASE WHEN root_id IS NOT NULL THEN 'rooted' WHEN bool_or(steps > 0 AND reached = user_id) THEN 'on_loop'
        WHEN count(*) > count(DISTINCT reached) THEN 'below_loop' ELSE 'too_deep' END AS chain_state
FROM walks LEFT JOIN roots ON roots.id = reached
GROUP BY user_id
