WITH present AS (
    FROM app_users WHERE status IS DISTINCT FROM 'deleted' AND username != ''
), pairs AS (
    SELECT p.id AS member, min(k.id) AS keeper
    FROM present p JOIN present k ON lower(k.username) = lower(p.username) AND k.telegram_id IS NOT NULL
    WHERE p.auth_type = 'telegram' AND p.telegram_id IS NULL GROUP BY p.id
), members AS (
    FROM pairs UNION SELECT keeper, keeper FROM pairs
), merged AS (
    SELECT keeper AS user_id, count(*) - 1 AS merged_accounts,
        coalesce(sum(balance_kopeks), 0)::BIGINT AS balance_kopeks,
        bool_or(has_had_paid_subscription) AS has_had_paid_subscription,
        coalesce(arg_max(partner_status, list_position(['rejected', 'pending', 'approved'], partner_status)), 'none')
            AS partner_status,
        first(email ORDER BY email IS NULL, member != keeper, member) AS email
    FROM members JOIN app_users ON id = member GROUP BY keeper
)
SELECT *,
    (SELECT count(*) FROM members JOIN subscriptions t ON t.user_id = member WHERE keeper = g.user_id)
        AS subscription_count,
    (SELECT count(*) FROM members JOIN ledger_entries t ON t.user_id = member WHERE keeper = g.user_id) AS ledger_count,
    (SELECT count(*) FROM members m JOIN app_users t ON t.referred_by_id = m.member
        ANTI JOIN members inside ON inside.keeper = m.keeper AND inside.member = t.id
        WHERE m.keeper = g.user_id) AS referral_count,
    (SELECT coalesce(sum(amount_kopeks), 0)::BIGINT FROM members m JOIN referral_earnings t ON t.user_id = m.member
        ANTI JOIN members inside ON inside.keeper = m.keeper AND inside.member = t.referral_id
        WHERE m.keeper = g.user_id) AS earned_kopeks
FROM merged g
