WITH gateways AS (
    SELECT unnest(['telegram_stars', 'tribute', 'yookassa', 'cryptobot', 'heleket', 'mulenpay', 'pal24', 'wata',
        'platega', 'cloudpayments', 'freekassa', 'kassa_ai', 'riopay', 'severpay'])
)
SELECT created_at::DATE AS revenue_date, sum(abs(amount_kopeks))::BIGINT AS income_kopeks
FROM ledger_entries
WHERE is_completed AND entry_type IN ('deposit', 'subscription_payment') AND payment_method IN (FROM gateways)
    AND created_at >= '2023-12-31 23:59:59+00'
GROUP BY ALL
