WITH gateways AS (
    SELECT unnest(['telegram_stars', 'tribute', 'yookassa', 'cryptobot', 'heleket', 'mulenpay', 'pal24', 'wata',
        'platega', 'cloudpayments', 'freekassa', 'kassa_ai', 'riopay', 'severpay'])
), conversions AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'converted_at' AS TIMESTAMPTZ) AS converted_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'conversions')
), span AS (
    SELECT TIMESTAMPTZ '2023-12-31 00:00:00+00' AS since, TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now
), recent AS (
    SELECT *, abs(amount_kopeks) AS kopeks FROM ledger_entries, span
    WHERE is_completed AND created_at BETWEEN since AND now
), figures AS (
    SELECT
        (SELECT coalesce(sum(kopeks), 0) FROM recent WHERE entry_type = 'deposit' AND payment_method = 'manual')
            AS manual,
        (SELECT coalesce(sum(kopeks), 0) FROM recent
            WHERE is_completed AND entry_type IN ('deposit', 'subscription_payment')
                AND payment_method IN (FROM gateways)) AS income,
        (SELECT count(*) FROM recent WHERE entry_type = 'subscription_payment' AND user_id IN (
            SELECT user_id FROM ledger_entries, span
            WHERE is_completed AND entry_type = 'subscription_payment' AND created_at < since)) AS renewals,
        (SELECT coalesce(sum(kopeks), 0)::BIGINT FROM recent
            WHERE entry_type = 'subscription_payment' AND description ILIKE '%трафик%') AS addon_kopeks,
        (SELECT count(*) FROM subscriptions WHERE status = 'active' AND NOT is_trial) AS active_paid,
        (SELECT count(*) FROM subscriptions WHERE status = 'active' AND is_trial) AS active_trials,
        (SELECT count(*) FROM subscriptions, span WHERE is_trial AND created_at BETWEEN since AND now) AS new_trials,
        greatest(
            (SELECT count(*) FROM conversions, span WHERE converted_at BETWEEN since AND now),
            (SELECT count(*) FROM app_users, span WHERE has_had_paid_subscription AND created_at BETWEEN since AND now)
        ) AS conversions
)
SELECT (manual + income)::BIGINT AS revenue_kopeks, manual::BIGINT AS manual_kopeks, * EXCLUDE (manual, income),
    if(conversions = 0, 0, round_even(1000 * conversions / (new_trials + conversions), 0) / 10) AS conversion_percent
FROM figures
