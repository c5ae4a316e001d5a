WITH activity AS (
    SELECT referred_by_id AS referrer_id, created_at, 1 AS invited, 0 AS kopeks FROM app_users
    UNION ALL SELECT user_id, created_at, 0, amount_kopeks FROM referral_earnings
), calendar AS (
    SELECT id AS referrer_id, DATE '2023-12-31' + unnest(range(30))::INTEGER AS series_date
    FROM app_users WHERE id IN (SELECT referrer_id FROM activity)
)
SELECT c.referrer_id, series_date, coalesce(sum(invited), 0)::BIGINT AS invited,
    coalesce(sum(kopeks), 0)::BIGINT AS earned_kopeks
FROM calendar c
LEFT JOIN activity a
    ON a.referrer_id = c.referrer_id AND created_at::DATE = series_date AND created_at >= '2023-12-31 23:59:59+00'
GROUP BY ALL
