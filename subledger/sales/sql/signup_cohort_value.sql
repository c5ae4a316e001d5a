WITH gateways AS (
    SELECT unnest(['telegram_stars', 'tribute', 'yookassa', 'cryptobot', 'heleket', 'mulenpay', 'pal24', 'wata',
        'platega', 'cloudpayments', 'freekassa', 'kassa_ai', 'riopay', 'severpay'])
), members AS (
    SELECT id, date_trunc('month', created_at)::DATE AS cohort_month,
        CASE WHEN id IN (SELECT user_id FROM campaign_registrations) THEN 'campaign'
            WHEN referred_by_id IS NOT NULL THEN 'referral' ELSE 'direct' END AS channel,
        unnest(generate_series(0, date_diff('month', cohort_month, DATE '2024-01-01')))::INTEGER AS month_offset
    FROM app_users WHERE created_at IS NOT NULL
), money AS (
    SELECT user_id, date_trunc('month', created_at)::DATE AS paid_month, is_completed
        AND entry_type = 'subscription_payment' AS bought,
        if(is_completed AND entry_type IN ('deposit', 'subscription_payment') AND payment_method IN (FROM gateways),
            abs(amount_kopeks), 0) AS income
    FROM ledger_entries
), months AS (
    SELECT cohort_month, channel, month_offset, count(DISTINCT id) AS cohort_users,
        count(DISTINCT id) FILTER (bought) AS payers, coalesce(sum(income), 0)::BIGINT AS income_kopeks
    FROM members LEFT JOIN money ON user_id = id AND paid_month = cohort_month + to_months(month_offset)
    GROUP BY ALL
)
SELECT *,
    sum(income_kopeks) OVER (PARTITION BY cohort_month, channel ORDER BY month_offset) / cohort_users
        AS cumulative_income_per_user
FROM months
