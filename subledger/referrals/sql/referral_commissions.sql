WITH first_campaigns AS (
    SELECT user_id, first(campaign_id ORDER BY created_at NULLS LAST, id) AS campaign_id
    FROM campaign_registrations GROUP BY user_id
), topups AS (
    SELECT l.id, l.user_id, r.id AS referrer_id,
        amount_kopeks * if(r.referral_commission_percent BETWEEN 0 AND 100, r.referral_commission_percent, 25) // 100
            AS commission,
        amount_kopeks >= 10000 AND count(*) FILTER (amount_kopeks >= 10000)
            OVER (PARTITION BY l.user_id ORDER BY l.created_at NULLS LAST, l.id) = 1 AS is_first
    FROM ledger_entries l JOIN app_users u ON u.id = l.user_id JOIN app_users r ON r.id = u.referred_by_id
    WHERE is_completed AND entry_type = 'deposit' AND amount_kopeks > 0 AND payment_method NOT IN ('manual', 'balance')
)
SELECT id AS ledger_id, user_id, referrer_id,
    if(is_first, 'referral_first_topup', 'referral_commission_topup') AS reason,
    commission + if(is_first, 10000, 0) AS referrer_kopeks, if(is_first, 10000, 0)::BIGINT AS bonus_kopeks, campaign_id
FROM topups LEFT JOIN first_campaigns USING (user_id)
WHERE referrer_kopeks > 0
