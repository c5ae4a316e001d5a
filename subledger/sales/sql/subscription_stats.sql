WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), conversions AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'converted_at' AS TIMESTAMPTZ) AS converted_at,
        try_cast(j->>'trial_duration_days' AS INTEGER) AS trial_duration_days,
        try_cast(j->>'first_payment_amount_kopeks' AS BIGINT) AS first_payment_amount_kopeks
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'conversions')
), plans AS (
    SELECT count(*) AS total_subscriptions, count(*) FILTER (is_trial) AS used_trials,
        count(*) FILTER (is_trial AND s.status IN ('active', 'trial') AND end_date > now) AS running_trials,
        count(*) FILTER (is_trial AND end_date <= now AND NOT has_had_paid_subscription) AS resettable_trials
    FROM clock, subscriptions s LEFT JOIN app_users u ON u.id = s.user_id
), purchases AS (
    SELECT count(*) FILTER (created_at >= '2024-01-30') AS purchases_today,
        count(*) FILTER (created_at >= '2024-01-23') AS purchases_7d,
        count(*) FILTER (created_at >= '2023-12-31') AS purchases_30d
    FROM ledger_entries WHERE is_completed AND entry_type = 'subscription_payment'
), converted AS (
    SELECT count(*) AS conversions, count(*) FILTER (converted_at >= now - INTERVAL 30 DAY) AS conversions_30d,
        coalesce(avg(trial_duration_days), 0) AS mean_trial_days,
        coalesce(avg(first_payment_amount_kopeks), 0) AS mean_first_payment_kopeks
    FROM conversions, clock
)
SELECT * FROM plans, purchases, converted
