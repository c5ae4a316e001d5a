WITH gateways AS (
    SELECT unnest(['telegram_stars', 'tribute', 'yookassa', 'cryptobot', 'heleket', 'mulenpay', 'pal24', 'wata',
        'platega', 'cloudpayments', 'freekassa', 'kassa_ai', 'riopay', 'severpay'])
), done AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start, entry_type, payment_method,
        abs(amount_kopeks) AS kopeks,
        is_completed AND entry_type IN ('deposit', 'subscription_payment')
            AND payment_method IN (FROM gateways) AS income,
        entry_type = 'withdrawal' AS expense
    FROM ledger_entries WHERE is_completed AND created_at IS NOT NULL
), totals AS (
    SELECT month_start, count(*) FILTER (income) AS incomes, count(*) FILTER (expense) AS expenses,
        coalesce(sum(kopeks) FILTER (income), 0)::BIGINT AS gained,
            coalesce(sum(kopeks) FILTER (expense), 0)::BIGINT AS lost
    FROM done GROUP BY ALL
)
SELECT month_start, 'type' AS grain, entry_type AS bucket, count(*) AS entries, sum(kopeks)::BIGINT AS amount_kopeks
FROM done GROUP BY ALL
UNION ALL
SELECT month_start, 'method', coalesce(payment_method, '(none)'), count(*), sum(kopeks)::BIGINT
FROM done WHERE entry_type IN ('deposit', 'subscription_payment') GROUP BY ALL
UNION ALL SELECT month_start, 'total', 'income', incomes, gained FROM totals
UNION ALL SELECT month_start, 'total', 'expenses', expenses, lost FROM totals
UNION ALL SELECT month_start, 'total', 'profit', incomes + expenses, gained - lost FROM totals
