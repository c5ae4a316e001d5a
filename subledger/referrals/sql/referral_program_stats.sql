WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), invitations AS (
    SELECT referred_by_id AS id, count(*) AS everyone, count(*) FILTER (has_made_first_topup) AS paying
    FROM app_users GROUP BY referred_by_id
), people AS (
    SELECT partner_status, count(*) AS user_count, count(everyone) AS referrers,
        coalesce(sum(everyone), 0)::BIGINT AS referrals, coalesce(sum(paying), 0)::BIGINT AS paying_referrals,
        if(referrals = 0, 0, round_even(10000 * paying_referrals / referrals, 0) / 100) AS paying_percent
    FROM app_users LEFT JOIN invitations USING (id) GROUP BY partner_status
), payouts AS (
    SELECT partner_status, coalesce(sum(amount_kopeks), 0)::BIGINT AS paid_total,
        sum(if(e.created_at >= date_trunc('day', now), amount_kopeks, 0))::BIGINT AS paid_today,
        sum(if(e.created_at >= now - INTERVAL 7 DAY, amount_kopeks, 0))::BIGINT AS paid_7d,
        sum(if(e.created_at >= now - INTERVAL 30 DAY, amount_kopeks, 0))::BIGINT AS paid_30d,
        sum(if(e.created_at >= now - INTERVAL 365 DAY, amount_kopeks, 0))::BIGINT AS paid_365d
    FROM clock, app_users u LEFT JOIN referral_earnings e ON e.user_id = u.id GROUP BY partner_status
)
SELECT * FROM people JOIN payouts USING (partner_status)
