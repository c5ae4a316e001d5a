WITH gateways AS (
    SELECT unnest(['telegram_stars', 'tribute', 'yookassa', 'cryptobot', 'heleket', 'mulenpay', 'pal24', 'wata',
        'platega', 'cloudpayments', 'freekassa', 'kassa_ai', 'riopay', 'severpay'])
), counted AS (
    SELECT strftime(created_at, '%Y-%m-%d') AS day_label, payment_method, abs(amount_kopeks) AS kopeks
    FROM ledger_entries
    WHERE is_completed AND entry_type IN ('deposit', 'subscription_payment')
        AND (payment_method = 'manual' OR payment_method IN (FROM gateways))
        AND created_at BETWEEN '2020-01-01 00:00:00+00' AND '2024-01-30 23:59:59+00'
), grains AS (
    SELECT 'day_method' AS grain, * FROM counted
    UNION ALL SELECT 'day', day_label, 'all', kopeks FROM counted
    UNION ALL SELECT 'method', 'all', payment_method, kopeks FROM counted
    UNION ALL SELECT 'total', 'all', 'all', kopeks FROM counted
)
SELECT grain, day_label, payment_method, count(*) AS entries, sum(kopeks)::BIGINT AS amount_kopeks,
    (sum(kopeks) // count(*))::BIGINT AS mean_kopeks
FROM grains GROUP BY ALL
