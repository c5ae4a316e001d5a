WITH gateways AS (
    SELECT unnest(['telegram_stars', 'tribute', 'yookassa', 'cryptobot', 'heleket', 'mulenpay', 'pal24', 'wata',
        'platega', 'cloudpayments', 'freekassa', 'kassa_ai', 'riopay', 'severpay'])
), conversions AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'converted_at' AS TIMESTAMPTZ) AS converted_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'conversions')
), tickets AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'created_at' AS TIMESTAMPTZ) AS created_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'tickets')
), facts AS (
    SELECT 'user' AS fact, created_at, 0::BIGINT AS kopeks FROM app_users
    UNION ALL SELECT CASE is_trial WHEN true THEN 'trial' WHEN false THEN 'paid' ELSE 'other' END, created_at, 0
        FROM subscriptions
    UNION ALL SELECT 'conversion', converted_at, 0 FROM conversions
    UNION ALL SELECT 'ticket', created_at, 0 FROM tickets
    UNION ALL
    SELECT CASE WHEN is_completed AND entry_type = 'subscription_payment' THEN 'purchase'
        WHEN is_completed AND entry_type = 'deposit' AND payment_method IN (FROM gateways)
            AND NOT regexp_matches(lower(description), 'реферал|referral') THEN 'deposit'
        ELSE 'other' END, created_at, abs(amount_kopeks)
    FROM ledger_entries
), dated AS (
    SELECT *, (created_at AT TIME ZONE 'Europe/Moscow')::DATE AS local_date FROM facts WHERE created_at IS NOT NULL
), reports AS (
    SELECT DISTINCT local_date AS report_date, report_kind, local_date - span AS day_before
    FROM dated, (VALUES ('daily', 1), ('weekly', 7), ('monthly', 30)) kinds(report_kind, span)
    WHERE fact NOT IN ('conversion', 'ticket')
)
SELECT report_date, report_kind, count(*) FILTER (fact = 'user') AS new_users,
    count(*) FILTER (fact = 'trial') AS new_trials,
    count(*) FILTER (fact = 'conversion') AS conversions, count(*) FILTER (fact IN ('paid', 'conversion')) AS new_paid,
    if(new_trials = 0, 0, 100 * conversions / new_trials) AS conversion_percent,
    count(*) FILTER (fact = 'purchase') AS purchases, sum(if(fact = 'purchase', kopeks, 0))::BIGINT AS spend_kopeks,
    count(*) FILTER (fact = 'deposit') AS deposits, sum(if(fact = 'deposit', kopeks, 0))::BIGINT AS deposit_kopeks,
    count(*) FILTER (fact = 'ticket') AS new_tickets
FROM reports JOIN dated ON local_date > day_before AND local_date <= report_date
GROUP BY report_date, report_kind
