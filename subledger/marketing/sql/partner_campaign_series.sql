WITH calendar AS (
    SELECT id, partner_user_id, DATE '2023-12-31' + unnest(range(30))::INTEGER AS series_date
    FROM shop_catalog WHERE kind = 'campaign' AND partner_user_id IS NOT NULL
)
SELECT c.id AS campaign_id, partner_user_id, series_date,
    (SELECT count(*) FROM campaign_registrations r JOIN app_users u ON u.id = r.user_id
        WHERE r.campaign_id = c.id AND u.referred_by_id = partner_user_id AND r.created_at::DATE = series_date
            AND r.created_at >= '2023-12-31 23:59:59+00') AS referrals,
    (SELECT coalesce(sum(amount_kopeks), 0)::BIGINT FROM referral_earnings e
        WHERE e.campaign_id = c.id AND e.user_id = partner_user_id AND e.created_at::DATE = series_date
            AND e.created_at >= '2023-12-31 23:59:59+00') AS earned_kopeks
FROM calendar c
