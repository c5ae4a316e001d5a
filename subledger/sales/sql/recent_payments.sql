WITH gateways AS (
    SELECT unnest(['telegram_stars', 'tribute', 'yookassa', 'cryptobot', 'heleket', 'mulenpay', 'pal24', 'wata',
        'platega', 'cloudpayments', 'freekassa', 'kassa_ai', 'riopay', 'severpay'])
)
SELECT id AS ledger_id, user_id, entry_type, payment_method, abs(amount_kopeks) AS amount_kopeks, created_at
FROM ledger_entries
WHERE is_completed AND entry_type IN ('deposit', 'subscription_payment') AND payment_method IN (FROM gateways)
ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 50
