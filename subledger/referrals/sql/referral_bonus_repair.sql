WITH first_deposits AS (
    SELECT user_id, first(amount_kopeks ORDER BY created_at NULLS LAST, id) AS kopeks
    FROM ledger_entries WHERE entry_type = 'deposit' GROUP BY user_id
)
SELECT u.id AS user_id, r.id AS referrer_id, kopeks AS first_deposit_kopeks, 10000::BIGINT AS user_bonus_kopeks,
    greatest(10000,
        kopeks * if(r.referral_commission_percent BETWEEN 0 AND 100, r.referral_commission_percent, 25) // 100)
        AS referrer_bonus_kopeks
FROM app_users u JOIN app_users r ON r.id = u.referred_by_id JOIN first_deposits d ON d.user_id = u.id
WHERE kopeks >= 10000 AND NOT EXISTS (
    FROM referral_earnings e WHERE reason = 'referral_first_topup' AND e.user_id = r.id AND e.referral_id = u.id)
