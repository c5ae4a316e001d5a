WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), touched AS (
    SELECT user_id, count(*) AS touches, first(campaign_id ORDER BY created_at NULLS LAST, id) AS first_campaign_id,
        first(campaign_id ORDER BY created_at DESC NULLS LAST, id DESC) AS last_campaign_id,
        coalesce(sum(balance_bonus_kopeks), 0)::BIGINT AS bonus_kopeks
    FROM campaign_registrations GROUP BY user_id
)
SELECT t.*, has_had_paid_subscription,
    EXISTS (FROM subscriptions s, clock WHERE s.user_id = u.id AND s.status = 'active' AND end_date > now) AS is_live,
    (SELECT count(*) FROM referral_earnings WHERE referral_id = u.id AND campaign_id IS NULL) AS backfilled_earnings,
    (SELECT coalesce(sum(amount_kopeks), 0)::BIGINT FROM referral_earnings
        WHERE referral_id = u.id AND campaign_id IS NULL)
        AS backfilled_kopeks
FROM touched t JOIN app_users u ON u.id = t.user_id
