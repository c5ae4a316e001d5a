WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), buyers AS (
    SELECT u.id AS user_id, u.status AS user_status, coalesce(u.balance_kopeks, 0) AS balance,
        if(u.promo_offer_discount_expires_at <= now, 0, least(greatest(u.promo_offer_discount_percent, 0), 100))
            AS offer,
        try_cast(g.promo_group.period_discounts AS JSON) AS period_discounts,
        least(greatest(g.promo_group.device_percent, 0), 100) AS device_percent,
        least(greatest(g.promo_group.traffic_percent, 0), 100) AS traffic_percent,
        least(greatest(g.promo_group.server_percent, 0), 100) AS server_percent,
        g.promo_group.applies_to_addons
    FROM clock, app_users u LEFT JOIN shop_catalog g ON g.kind = 'promo_group' AND g.id = u.promo_group_id
), packs AS (
    SELECT id, try_cast(tariff.pack_prices AS JSON) AS prices, unnest(json_keys(prices)) AS size
    FROM shop_catalog WHERE kind = 'tariff'
), addons AS (
    SELECT id AS tariff_id, 'device' AS addon, tariff.device_price_kopeks AS price FROM shop_catalog
    WHERE kind = 'tariff'
    UNION ALL SELECT id, 'pack_' || size, try_cast(prices->>size AS BIGINT) FROM packs
)
SELECT id AS subscription_id, addon,
    price - floor(price * if(applies_to_addons, if(addon = 'device', device_percent, traffic_percent), 0) / 100)::BIGINT
        AS monthly_kopeks,
    greatest(30, (epoch_us(end_date) - epoch_us(now)) // 86400000000)::INTEGER AS charged_days,
    greatest(floor(monthly_kopeks * charged_days / 30), if(monthly_kopeks > 0, 100, NULL))::BIGINT AS final_kopeks
FROM clock, subscriptions JOIN buyers USING (user_id) JOIN addons USING (tariff_id)
WHERE status = 'active' AND NOT is_trial AND end_date > now AND price IS NOT NULL
