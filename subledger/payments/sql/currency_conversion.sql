WITH rated AS (
    SELECT callback_id, paid_amount,
        CASE WHEN currency = 'RUB' THEN 1 WHEN currency = 'XTR' THEN 1.3
            WHEN currency IN ('USD', 'USDT') THEN coalesce((
                SELECT usd_rate.rate FROM shop_catalog
                WHERE kind = 'usd_rate' AND usd_rate.rate > 50 AND usd_rate.rate < 200
                    AND usd_rate.fetched_at <= event_at
                ORDER BY usd_rate.fetched_at DESC, id DESC LIMIT 1), 95)
        END::DOUBLE AS rate
    FROM (SELECT DISTINCT * FROM payment_callbacks)
)
SELECT callback_id, rate,
    if(regexp_full_match(paid_amount, '[0-9]+(\.[0-9]+)?'), try_cast(paid_amount AS DOUBLE) * rate, NULL) AS roubles
FROM rated
