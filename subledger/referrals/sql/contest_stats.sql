WITH contests AS (
    SELECT id, contest.contest_type, contest.start_at,
        if(contest.end_at = date_trunc('day', contest.end_at),
            contest.end_at + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND, contest.end_at) AS last_at
    FROM shop_catalog WHERE kind = 'contest' AND is_active
), entries AS (
    SELECT c.id AS contest_id, c.contest_type, u.id AS referral_id, u.referred_by_id AS referrer_id, u.created_at,
        min(l.created_at) FILTER (entry_type = 'subscription_payment') AS paid_at,
        coalesce(sum(abs(amount_kopeks)) FILTER (entry_type = 'subscription_payment'), 0) AS paid,
        coalesce(sum(abs(amount_kopeks)) FILTER (entry_type = 'deposit' AND payment_method IS NOT NULL), 0) AS deposited
    FROM contests c
    JOIN app_users u ON u.referred_by_id IS NOT NULL AND u.created_at BETWEEN c.start_at AND c.last_at
    LEFT JOIN ledger_entries l ON l.user_id = u.id AND l.is_completed AND l.created_at BETWEEN c.start_at AND c.last_at
    GROUP BY ALL
), spend AS (
    SELECT user_id, count(*) AS purchases, sum(abs(amount_kopeks)) AS kopeks
    FROM ledger_entries WHERE is_completed AND entry_type = 'subscription_payment' GROUP BY user_id
)
SELECT c.id AS contest_id, count(paid_at) AS paid_referrals, count(referral_id) - count(paid_at) AS unpaid_referrals,
    coalesce(sum(deposited), 0)::BIGINT AS deposit_kopeks, coalesce(sum(paid), 0)::BIGINT AS spend_inside_kopeks,
    coalesce(sum(kopeks), 0)::BIGINT - spend_inside_kopeks AS spend_outside_kopeks
FROM contests c LEFT JOIN entries e ON e.contest_id = c.id LEFT JOIN spend ON user_id = referral_id
GROUP BY c.id
