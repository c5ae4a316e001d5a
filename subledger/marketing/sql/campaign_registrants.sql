WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now)
SELECT r.id AS registration_id, campaign_id, r.user_id, bonus_type, balance_bonus_kopeks, r.created_at, balance_kopeks,
    has_had_paid_subscription,
    EXISTS (FROM subscriptions s, clock WHERE s.user_id = u.id AND s.status = 'active' AND end_date > now) AS is_live
FROM campaign_registrations r JOIN app_users u ON u.id = r.user_id
