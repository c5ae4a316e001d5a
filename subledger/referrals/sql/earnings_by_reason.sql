WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now)
SELECT user_id AS referrer_id, reason, count(*) AS rewards, sum(amount_kopeks)::BIGINT AS earned_kopeks,
    sum(if(created_at >= now - INTERVAL 30 DAY, amount_kopeks, 0))::BIGINT AS earned_30d,
    sum(if(created_at >= now - INTERVAL 7 DAY, amount_kopeks, 0))::BIGINT AS earned_7d,
    sum(if(created_at >= now - INTERVAL 14 DAY, amount_kopeks, 0))::BIGINT - earned_7d AS earned_previous_7d
FROM referral_earnings, clock GROUP BY user_id, reason
