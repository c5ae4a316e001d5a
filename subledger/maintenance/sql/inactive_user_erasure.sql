WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), erased AS (
    SELECT id FROM app_users, clock
    WHERE status = 'active' AND last_activity < now - INTERVAL 90 DAY
        AND id NOT IN (SELECT user_id FROM subscriptions, clock WHERE end_date >= now - INTERVAL 90 DAY)
)
SELECT e.id AS user_id,
    (SELECT count(*) FROM subscriptions t WHERE t.user_id = e.id) AS subscriptions_removed,
    (SELECT count(*) FROM ledger_entries t WHERE t.user_id = e.id) AS ledger_removed,
    (SELECT count(*) FROM payment_callbacks t WHERE t.user_id = e.id) AS callbacks_removed,
    (SELECT count(*) FROM campaign_registrations t WHERE t.user_id = e.id) AS registrations_removed,
    (SELECT count(*) FROM referral_earnings t WHERE t.user_id = e.id)
        + (SELECT count(*) FROM referral_earnings t WHERE t.referral_id = e.id AND t.referral_id != t.user_id)
            AS earnings_removed,
    (SELECT count(*) FROM app_users t WHERE t.referred_by_id = e.id AND t.id NOT IN (FROM erased)) AS referrals_unlinked
FROM erased e
