WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now),
daily_tariffs AS (SELECT id FROM shop_catalog WHERE kind = 'tariff' AND tariff.is_daily),
plans AS (
    SELECT *, (status = 'active' AND end_date > now) IS TRUE AS live,
        coalesce(s.tariff_id IN (FROM daily_tariffs), false) AND NOT is_daily_paused AS billed_daily
    FROM subscriptions s, clock
), without_live AS (
    FROM app_users WHERE id NOT IN (SELECT user_id FROM plans WHERE live)
), members AS (
    SELECT 'all' AS segment, id AS user_id FROM app_users
    UNION SELECT 'active', user_id FROM plans WHERE live AND NOT is_trial
    UNION SELECT 'trial', user_id FROM plans WHERE is_trial
    UNION SELECT 'no_live', id FROM without_live
    UNION SELECT 'expired', id FROM without_live
        WHERE id IN (SELECT user_id FROM plans WHERE status IN ('expired', 'disabled') OR end_date <= now)
            OR has_had_paid_subscription AND id NOT IN (SELECT user_id FROM plans)
    UNION SELECT 'canceled', user_id FROM plans WHERE status = 'disabled'
    UNION SELECT 'expiring_' || span || 'd', user_id FROM plans, (VALUES (3), (7)) spans(span)
        WHERE live AND NOT billed_daily AND end_date <= now + to_days(span)
    UNION SELECT 'trial_ending', user_id FROM plans WHERE live AND is_trial AND end_date <= now + INTERVAL 3 DAY
    UNION SELECT 'trial_expired', user_id FROM plans WHERE is_trial AND end_date <= now
    UNION SELECT 'zero_traffic', user_id FROM plans WHERE live AND (traffic_used_gb > 0) IS NOT TRUE
    UNION SELECT 'low_balance', id FROM app_users WHERE balance_kopeks BETWEEN 1 AND 9999
    UNION SELECT 'inactive_' || span || 'd', id FROM app_users, clock, (VALUES (30), (60), (90)) spans(span)
        WHERE last_activity < now - to_days(span)
    UNION SELECT if(referred_by_id IS NULL, 'direct', 'referred'), id FROM app_users
    UNION SELECT 'tariff_' || tariff_id, user_id FROM plans WHERE live AND tariff_id IS NOT NULL
)
SELECT * FROM members WHERE user_id IN (SELECT id FROM app_users WHERE status = 'active')
