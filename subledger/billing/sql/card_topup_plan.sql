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
), saved_cards AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'is_active' AS BOOLEAN) AS is_active
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'saved_cards')
), due AS (
    SELECT id, user_id, balance, coalesce(list_min(periods), 30) AS span,
        coalesce((prices->>span::VARCHAR)::BIGINT, 0) AS base,
        greatest(device_limit - tariff.device_limit, 0) * coalesce(tariff.device_price_kopeks, 5000)
            * greatest(1, round_even(span / 30, 0))::BIGINT AS devices,
        base - floor(base * least(greatest((period_discounts->>span::VARCHAR)::INTEGER, 0), 100) / 100)
            + devices - floor(devices * device_percent / 100) AS regular,
        (regular - floor(regular * offer / 100))::BIGINT AS price,
        user_id IN (SELECT user_id FROM saved_cards WHERE is_active) AS has_card
    FROM clock, subscriptions JOIN buyers USING (user_id) JOIN tariffs USING (tariff_id)
    WHERE autopay_enabled AND NOT is_trial AND NOT is_daily AND (
        status = 'active' AND end_date <= now + to_days(least(coalesce(nullif(autopay_days_before, 0), 3), 4))
        OR status = 'expired' AND end_date >= now - INTERVAL 48 HOUR)
)
SELECT id AS subscription_id, user_id, if(has_card, 'charge', 'no_card') AS outcome,
    price - balance AS shortfall_kopeks,
    if(has_card, greatest(shortfall_kopeks, 5000), NULL) AS topup_kopeks
FROM due WHERE price > 0 AND shortfall_kopeks > 0
