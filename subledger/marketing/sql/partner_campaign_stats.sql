WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), campaigns AS (
    SELECT c.id AS campaign_id, partner_user_id, count(r.id) AS registrations,
        count(*) FILTER (u.referred_by_id = partner_user_id) AS referrals
    FROM shop_catalog c
    LEFT JOIN campaign_registrations r ON r.campaign_id = c.id LEFT JOIN app_users u ON u.id = r.user_id
    WHERE kind = 'campaign' AND partner_user_id IS NOT NULL
    GROUP BY c.id, partner_user_id
)
SELECT c.*, count(DISTINCT referral_id) AS paid_referrals,
    if(referrals = 0, 0, round_even(10000 * paid_referrals / referrals, 0) / 100) AS conversion_percent,
    coalesce(sum(amount_kopeks), 0)::BIGINT AS earned_kopeks,
    sum(if(created_at >= now - INTERVAL 30 DAY, amount_kopeks, 0))::BIGINT AS earned_30d,
    sum(if(created_at >= now - INTERVAL 7 DAY, amount_kopeks, 0))::BIGINT AS earned_7d,
    sum(if(created_at >= now - INTERVAL 14 DAY, amount_kopeks, 0))::BIGINT - earned_7d AS earned_previous_7d
FROM clock, campaigns c LEFT JOIN referral_earnings e ON e.campaign_id = c.campaign_id AND e.user_id = partner_user_id
GROUP BY c.campaign_id, partner_user_id, registrations, referrals
