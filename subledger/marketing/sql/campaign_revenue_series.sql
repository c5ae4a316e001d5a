WITH gateways AS (
    SELECT unnest(['telegram_stars', 'tribute', 'yookassa', 'cryptobot', 'heleket', 'mulenpay', 'pal24', 'wata',
        'platega', 'cloudpayments', 'freekassa', 'kassa_ai', 'riopay', 'severpay'])
), facts AS (
    SELECT campaign_id, created_at, 1 AS registered, 0 AS revenue, 0 AS spend FROM campaign_registrations
    UNION ALL
    SELECT campaign_id, created_at, 0,
        if(is_completed AND entry_type = 'deposit' AND payment_method IN (FROM gateways), amount_kopeks, 0),
        if(is_completed AND entry_type = 'subscription_payment', abs(amount_kopeks), 0)
    FROM ledger_entries JOIN (SELECT DISTINCT campaign_id, user_id FROM campaign_registrations) USING (user_id)
), calendar AS (
    SELECT id, DATE '2023-12-31' + unnest(range(30))::INTEGER AS series_date FROM shop_catalog WHERE kind = 'campaign'
)
SELECT id AS campaign_id, series_date, coalesce(sum(registered), 0)::BIGINT AS registrations,
    coalesce(sum(revenue), 0)::BIGINT AS revenue_kopeks, coalesce(sum(spend), 0)::BIGINT AS spend_kopeks
FROM calendar
LEFT JOIN facts ON facts.campaign_id = id AND created_at::DATE = series_date AND created_at >= '2023-12-31 23:59:59+00'
GROUP BY id, series_date
