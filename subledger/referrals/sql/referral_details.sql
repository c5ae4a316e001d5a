WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now)
SELECT referred_by_id AS referrer_id, id AS referral_id,
    (SELECT coalesce(sum(amount_kopeks), 0)::BIGINT FROM referral_earnings e
        WHERE e.user_id = u.referred_by_id AND e.referral_id = u.id) AS earned_kopeks,
    (SELECT count(*) FROM ledger_entries WHERE user_id = u.id AND is_completed AND entry_type = 'deposit') AS deposits,
    (SELECT coalesce(sum(amount_kopeks), 0)::BIGINT FROM ledger_entries
        WHERE user_id = u.id AND is_completed AND entry_type = 'deposit') AS deposit_kopeks,
    EXISTS (FROM subscriptions s WHERE s.user_id = u.id AND s.status = 'active' AND end_date > now) AS is_live,
    (last_activity > now - INTERVAL 31 DAY) IS TRUE AS is_active,
    floor((epoch_us(now) - epoch_us(created_at)) / 86400e6)::INTEGER AS age_days
FROM app_users u, clock WHERE referred_by_id IS NOT NULL
