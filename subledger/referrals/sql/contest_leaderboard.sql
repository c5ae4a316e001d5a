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
), entrants AS (
    SELECT contest_id, referrer_id,
        CASE contest_type WHEN 'referral_registered' THEN count(*)
            WHEN 'referral_paid' THEN count(paid_at) END AS score,
        count(*) AS referrals, count(paid_at) AS paid_referrals, sum(paid)::BIGINT AS amount_kopeks,
        sum(deposited)::BIGINT AS deposit_kopeks
    FROM entries GROUP BY contest_id, contest_type, referrer_id
)
SELECT contest_id, referrer_id,
    row_number() OVER (PARTITION BY contest_id ORDER BY score DESC, amount_kopeks DESC, referrer_id) AS place,
    * EXCLUDE (contest_id, referrer_id)
FROM entrants WHERE score > 0
