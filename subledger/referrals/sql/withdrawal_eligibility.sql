WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), withdrawals AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'amount_kopeks' AS BIGINT) AS amount_kopeks,
        j->>'status' AS status,
        try_cast(j->>'created_at' AS TIMESTAMPTZ) AS created_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'withdrawals')
), earners AS (
    SELECT user_id, sum(amount_kopeks)::BIGINT AS earned_kopeks, min(created_at) AS since FROM referral_earnings
    GROUP BY ALL
), figures AS (
    SELECT e.*, coalesce(balance_kopeks, 0) AS balance,
        (SELECT coalesce(sum(amount_kopeks), 0)::BIGINT FROM withdrawals w
            WHERE w.user_id = u.id AND w.status IN ('approved', 'completed')) AS withdrawn_kopeks,
        (SELECT coalesce(sum(amount_kopeks), 0)::BIGINT FROM withdrawals w
            WHERE w.user_id = u.id AND w.status = 'pending') AS pending_kopeks,
        (SELECT abs(coalesce(sum(amount_kopeks), 0))::BIGINT FROM ledger_entries l
            WHERE l.user_id = u.id AND is_completed AND entry_type IN ('subscription_payment', 'withdrawal')
                AND l.created_at >= since) AS spent_since_kopeks,
        (SELECT w.status = 'pending' OR w.created_at > now - INTERVAL 30 DAY FROM withdrawals w, clock
            WHERE w.user_id = u.id AND w.created_at IS NOT NULL ORDER BY w.created_at DESC, row_id DESC LIMIT 1)
                AS waiting
    FROM earners e JOIN app_users u ON u.id = e.user_id
)
SELECT user_id, earned_kopeks, withdrawn_kopeks, pending_kopeks,
    least(balance, greatest(0, earned_kopeks - withdrawn_kopeks - pending_kopeks)) AS available_kopeks,
        spent_since_kopeks,
    available_kopeks >= 100000 AND waiting IS NOT TRUE AS eligible
FROM figures
