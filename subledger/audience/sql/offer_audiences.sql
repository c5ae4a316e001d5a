WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), plans AS (
    SELECT *, if(is_trial, 'trial', 'paid') AS plan_kind FROM subscriptions, clock
    WHERE is_trial IS NOT NULL AND user_id IN (SELECT id FROM app_users WHERE status = 'active')
), mailable AS (
    FROM app_users WHERE status = 'active' AND email IS NOT NULL AND email_verified
)
SELECT 'no_subscription' AS segment, id AS user_id FROM app_users
    WHERE status = 'active' AND id NOT IN (SELECT user_id FROM subscriptions)
UNION SELECT plan_kind || '_active', user_id FROM plans WHERE status = 'active' AND end_date > now
UNION SELECT plan_kind || '_expired', user_id FROM plans WHERE status = 'expired' OR end_date <= now
UNION SELECT 'all_email', id FROM mailable
UNION SELECT 'email_only', id FROM mailable WHERE auth_type = 'email'
UNION SELECT 'telegram_with_email', id FROM mailable WHERE auth_type = 'telegram' AND telegram_id IS NOT NULL
UNION SELECT 'active_email', id FROM mailable WHERE id IN (SELECT user_id FROM subscriptions WHERE status = 'active')
UNION SELECT 'expired_email', id FROM mailable
    WHERE id IN (SELECT user_id FROM subscriptions WHERE status IN ('expired', 'disabled'))
UNION SELECT 'ready_to_renew', id FROM app_users
    WHERE balance_kopeks >= 20000 AND id IN (SELECT user_id FROM subscriptions, clock WHERE end_date <= now)
UNION SELECT 'funded_prospect', id FROM app_users
    WHERE balance_kopeks >= 99000 AND id NOT IN (SELECT user_id FROM subscriptions WHERE status IN ('active', 'trial'))
