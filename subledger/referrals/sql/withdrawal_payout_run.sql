WITH RECURSIVE clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), deposits AS (
    SELECT user_id AS id, sum(amount_kopeks) AS deposited,
        if(count(*) FILTER (created_at >= now - INTERVAL 30 DAY) > 10, 15, 0)
            + if(sum(amount_kopeks) FILTER (created_at >= now - INTERVAL 30 DAY) > 50000, 10, 0) AS points
    FROM ledger_entries, clock WHERE is_completed AND entry_type = 'deposit' AND payment_method IS NOT NULL
    GROUP BY user_id
), spending AS (
    SELECT user_id AS id, abs(sum(amount_kopeks)) AS spent
    FROM ledger_entries WHERE is_completed AND entry_type IN ('subscription_payment', 'withdrawal') GROUP BY user_id
), earnings AS (
    SELECT user_id AS id, sum(amount_kopeks) AS earned, count(*) FILTER (created_at >= now - INTERVAL 7 DAY) AS lately
    FROM referral_earnings, clock GROUP BY user_id
), invited AS (
    SELECT referred_by_id AS id, count(*) AS referrals, count(deposited) AS depositors, sum(points) AS referral_points
    FROM app_users LEFT JOIN deposits USING (id) GROUP BY referred_by_id
), risks AS (
    SELECT id AS user_id, coalesce(balance_kopeks, 0) AS opening,
        least(100,
            CASE WHEN deposited > 0 AND coalesce(spent, 0) = 0 THEN 40 WHEN spent > 0 AND deposited > 2 * spent THEN 25
                ELSE 0 END
            + if(earned > 0 AND referrals IS NULL, 50, 0) + coalesce(referral_points, 0)
            + if(depositors = 1 AND earned > 50000, 20, 0) + if(lately > 20, 15, 0))::INTEGER AS risk_score,
        CASE WHEN risk_score < 30 THEN 'low' WHEN risk_score < 50 THEN 'medium' WHEN risk_score < 70 THEN 'high'
            ELSE 'critical' END AS risk_level
    FROM app_users
    LEFT JOIN deposits USING (id) LEFT JOIN spending USING (id)
    LEFT JOIN earnings USING (id) LEFT JOIN invited USING (id)
), requests AS (
    SELECT row_id AS request_id, user_id, try_cast(j->>'amount_kopeks' AS BIGINT) AS amount_kopeks, risk_level,
        row_number() OVER (
            PARTITION BY user_id ORDER BY try_cast(j->>'created_at' AS TIMESTAMPTZ) NULLS LAST, row_id
        ) AS turn
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'withdrawals')
    LEFT JOIN risks USING (user_id)
    WHERE (j->>'status') = 'pending'
), wallets(user_id, turn, is_paid, balance) AS (
    SELECT user_id, 0::BIGINT, false, opening FROM risks
    UNION ALL
    SELECT r.user_id, r.turn, risk_level = 'low' AND amount_kopeks BETWEEN 1 AND balance AS pays,
        balance - if(pays, amount_kopeks, 0)
    FROM wallets w JOIN requests r ON r.user_id = w.user_id AND r.turn = w.turn + 1
)
SELECT request_id, user_id, amount_kopeks, risk_level,
    CASE WHEN risk_level IS NULL THEN 'unknown_user' WHEN coalesce(amount_kopeks, 0) <= 0 THEN 'bad_amount'
        WHEN risk_level != 'low' THEN 'held' WHEN is_paid THEN 'approved' ELSE 'unfunded' END AS outcome,
    balance AS balance_after
FROM requests LEFT JOIN wallets USING (user_id, turn)
