WITH RECURSIVE clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), buyers AS (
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
), due AS (
    SELECT id, user_id, end_date, balance, offer, coalesce(list_min(periods), 30) AS span,
        coalesce((prices->>span::VARCHAR)::BIGINT, 0) AS base,
        greatest(device_limit - tariff.device_limit, 0) * coalesce(tariff.device_price_kopeks, 5000)
            * greatest(1, round_even(span / 30, 0))::BIGINT AS devices,
        base - floor(base * least(greatest((period_discounts->>span::VARCHAR)::INTEGER, 0), 100) / 100)
            + devices - floor(devices * device_percent / 100) AS regular,
        row_number() OVER (PARTITION BY user_id ORDER BY end_date, id) AS turn
    FROM clock, subscriptions JOIN buyers USING (user_id) JOIN tariffs USING (tariff_id)
    WHERE autopay_enabled AND NOT is_trial AND NOT is_daily
        AND (status = 'active' OR status = 'expired' AND end_date >= now - INTERVAL 2 HOUR)
        AND floor((epoch_us(end_date) - epoch_us(now)) / 86400e6) <= least(coalesce(nullif(autopay_days_before, 0), 3),
            3)
        AND (last_webhook_update_at > now - INTERVAL 60 SECOND) IS NOT TRUE
), turns(user_id, turn, price, renewed, balance, offer) AS (
    SELECT user_id, 0::BIGINT, 0::BIGINT, false, balance, offer FROM due WHERE turn = 1
    UNION ALL
    SELECT w.user_id, d.turn, (regular - floor(regular * w.offer / 100))::BIGINT AS asked,
        asked > 0 AND asked <= w.balance AS taken, w.balance - if(taken, asked, 0), if(taken, 0, w.offer)
    FROM turns w JOIN due d ON d.user_id = w.user_id AND d.turn = w.turn + 1
)
SELECT id AS subscription_id, user_id,
    CASE WHEN price <= 0 THEN 'no_price' WHEN renewed THEN 'renewed' ELSE 'unfunded' END AS outcome,
        price AS price_kopeks,
    if(renewed, greatest(end_date, now) + to_days(span), end_date) AS end_date, turns.balance AS balance_after
FROM clock, due JOIN turns USING (user_id, turn)
