WITH spend AS (
    SELECT user_id, count(*) AS purchases, sum(abs(amount_kopeks)) AS kopeks
    FROM ledger_entries WHERE is_completed AND entry_type = 'subscription_payment' GROUP BY user_id
), first_campaigns AS (
    SELECT user_id, first(campaign_id ORDER BY created_at NULLS LAST, id) AS campaign_id
    FROM campaign_registrations GROUP BY user_id
), invited AS (
    SELECT referred_by_id AS id, count(*) AS referrals, sum(kopeks) AS kopeks
    FROM app_users LEFT JOIN spend ON user_id = app_users.id GROUP BY referred_by_id
)
SELECT u.id AS user_id, u.referred_by_id AS referrer_id, coalesce(referrals, 0) AS direct_referrals,
    (SELECT coalesce(sum(amount_kopeks), 0)::BIGINT FROM referral_earnings e WHERE e.user_id = u.id) AS earned_kopeks,
    coalesce(spend.kopeks, 0)::BIGINT AS own_spend_kopeks, coalesce(invited.kopeks, 0)::BIGINT AS direct_spend_kopeks,
    campaign_id
FROM app_users u
LEFT JOIN spend ON spend.user_id = u.id LEFT JOIN invited ON invited.id = u.id
LEFT JOIN first_campaigns f ON f.user_id = u.id
WHERE u.referred_by_id IS NOT NULL OR referrals > 0 OR f.user_id IS NOT NULL
