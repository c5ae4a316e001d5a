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
), tariffs AS (
    SELECT id AS tariff_id, is_active, tariff, tariff.is_daily IS TRUE AS is_daily,
        coalesce(try_cast(tariff.period_prices AS JSON), '{}') AS prices, json_keys(prices)::INTEGER[] AS periods
    FROM shop_catalog WHERE kind = 'tariff'
), periods AS (
    SELECT *, unnest(if(is_daily, [1], periods)) AS period_days
    FROM subscriptions JOIN buyers USING (user_id) JOIN tariffs USING (tariff_id)
), parts AS (
    SELECT *, coalesce(if(is_daily, tariff.daily_price_kopeks, (prices->>period_days::VARCHAR)::BIGINT), 0) AS base,
        greatest(device_limit - tariff.device_limit, 0) * coalesce(tariff.device_price_kopeks, 5000)
            * greatest(1, round_even(period_days / 30, 0))::BIGINT AS devices,
        least(greatest((period_discounts->>period_days::VARCHAR)::INTEGER, 0), 100) AS period_percent
    FROM periods
)
SELECT id AS subscription_id, period_days, base + devices AS list_kopeks,
    (floor(base * period_percent / 100) + floor(devices * device_percent / 100))::BIGINT AS group_discount_kopeks,
    floor((list_kopeks - group_discount_kopeks) * offer / 100)::BIGINT AS offer_discount_kopeks,
    list_kopeks - group_discount_kopeks - offer_discount_kopeks AS final_kopeks
FROM parts
