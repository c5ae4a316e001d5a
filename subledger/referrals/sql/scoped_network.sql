WITH RECURSIVE walks(user_id, reached, steps) AS (
    SELECT id, id, 0 FROM app_users
    UNION ALL
    SELECT w.user_id, inviter.id, w.steps + 1
    FROM walks w JOIN app_users u ON u.id = w.reached JOIN app_users inviter ON inviter.id = u.referred_by_id
    WHERE w.steps < 50
), spend AS (
    SELECT user_id, count(*) AS purchases, sum(abs(amount_kopeks)) AS kopeks
    FROM ledger_entries WHERE is_completed AND entry_type = 'subscription_payment' GROUP BY user_id
), campaigns AS (
    SELECT id, partner_user_id FROM shop_catalog WHERE kind = 'campaign'
), scopes AS (
    SELECT 'campaign' AS scope_kind, id AS scope_id FROM campaigns
    UNION ALL SELECT 'partner', id FROM app_users WHERE partner_status = 'approved'
), seeds AS (
    SELECT 'campaign' AS scope_kind, campaign_id AS scope_id, user_id AS seed FROM campaign_registrations
    UNION SELECT 'partner', partner_user_id, user_id
        FROM campaign_registrations r JOIN campaigns c ON c.id = r.campaign_id
    UNION SELECT 'partner', id, id FROM app_users WHERE partner_status = 'approved'
), members AS (
    SELECT scope_kind, scope_id, user_id, referred_by_id, bool_or(steps = 0) AS is_seed
    FROM seeds JOIN walks ON reached = seed JOIN app_users ON id = user_id GROUP BY ALL
)
SELECT s.scope_kind, s.scope_id, count(*) FILTER (m.is_seed) AS seeds, count(m.user_id) AS members,
    count(inviter.user_id) AS edges, coalesce(sum(kopeks), 0)::BIGINT AS spend_kopeks
FROM scopes s
LEFT JOIN members m ON m.scope_kind = s.scope_kind AND m.scope_id = s.scope_id
LEFT JOIN members inviter
    ON inviter.scope_kind = s.scope_kind AND inviter.scope_id = s.scope_id AND inviter.user_id = m.referred_by_id
LEFT JOIN spend ON spend.user_id = m.user_id
GROUP BY s.scope_kind, s.scope_id
