WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), invitations AS (
    SELECT referred_by_id AS id, count(*) AS everyone, count(*) FILTER (has_made_first_topup) AS paying,
        count(*) FILTER (u.id IN (SELECT user_id FROM subscriptions, clock WHERE status = 'active' AND end_date > now))
            AS running,
        count(*) FILTER (created_at >= now - INTERVAL 30 DAY) AS recent
    FROM app_users u, clock GROUP BY referred_by_id
), earnings AS (
    SELECT user_id AS id, sum(amount_kopeks) AS ever,
        sum(amount_kopeks) FILTER (created_at >= now - INTERVAL 30 DAY) AS days_30,
        sum(amount_kopeks) FILTER (created_at >= now - INTERVAL 14 DAY) AS days_14,
        sum(amount_kopeks) FILTER (created_at >= now - INTERVAL 7 DAY) AS days_7
    FROM referral_earnings, clock GROUP BY user_id
)
SELECT id AS referrer_id, coalesce(everyone, 0) AS invited, coalesce(paying, 0) AS topped_up,
    coalesce(running, 0) AS live,
    coalesce(recent, 0) AS invited_30d,
        coalesce(round_even(10000 * paying / everyone, 0) / 100, 0) AS conversion_percent,
    coalesce(ever, 0)::BIGINT AS earned_kopeks, coalesce(days_30, 0)::BIGINT AS earned_30d,
    coalesce(days_7, 0)::BIGINT AS earned_7d, coalesce(days_14, 0)::BIGINT - earned_7d AS earned_previous_7d,
    if(earned_previous_7d > 0, round_even(10000 * (earned_7d - earned_previous_7d) / earned_previous_7d, 0) / 100, 0)
        AS change_percent,
    CASE sign(earned_7d - earned_previous_7d) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'stable' END AS trend
FROM app_users LEFT JOIN invitations USING (id) LEFT JOIN earnings USING (id)
WHERE everyone IS NOT NULL OR ever IS NOT NULL
