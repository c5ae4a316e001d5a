WITH conversions AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'converted_at' AS TIMESTAMPTZ) AS converted_at,
        try_cast(j->>'trial_duration_days' AS INTEGER) AS trial_duration_days
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'conversions')
), people AS (
    SELECT *, CASE WHEN vk_id IS NOT NULL THEN 'vk' WHEN yandex_id IS NOT NULL THEN 'yandex'
        WHEN google_id IS NOT NULL THEN 'google' WHEN discord_id IS NOT NULL THEN 'discord'
        WHEN auth_type = 'email' THEN 'email' ELSE 'telegram' END AS provider
    FROM app_users
), steps AS (
    SELECT 'signup' AS step, id AS user_id, created_at AS happened_at, NULL::INTEGER AS trial_days FROM app_users
    UNION ALL SELECT 'trial', user_id, created_at, NULL FROM subscriptions WHERE is_trial
    UNION ALL SELECT 'conversion', user_id, converted_at, trial_duration_days FROM conversions
)
SELECT happened_at::DATE AS funnel_date, provider, count(*) FILTER (step = 'signup') AS signups,
    count(*) FILTER (step = 'signup' AND has_had_paid_subscription) AS paid_signups,
    count(*) FILTER (step = 'trial') AS trials, count(*) FILTER (step = 'conversion') AS conversions,
    coalesce(avg(trial_days), 0) AS mean_trial_days
FROM steps JOIN people ON people.id = steps.user_id
WHERE happened_at IS NOT NULL
GROUP BY ALL
