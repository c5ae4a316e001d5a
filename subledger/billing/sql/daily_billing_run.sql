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
), staged AS (
    SELECT id, user_id, status, end_date, balance, coalesce(tariff.daily_price_kopeks, 0) AS listed,
        listed - floor(listed * least(greatest((period_discounts->>'1')::INTEGER, 0), 100) / 100)::BIGINT AS price,
        CASE WHEN status = 'disabled' AND balance > 0 THEN 1
            WHEN status = 'expired' AND balance > 0 AND updated_at >= now - INTERVAL 24 HOUR THEN 2
            WHEN status = 'active' AND (last_daily_charge_at >= now - INTERVAL 24 HOUR) IS NOT TRUE THEN 3 END AS stage
    FROM clock, subscriptions JOIN buyers USING (user_id) JOIN tariffs USING (tariff_id)
    WHERE NOT is_trial AND NOT is_daily_paused AND is_active AND is_daily AND user_status = 'active'
), due AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY stage, end_date, id) AS turn FROM staged WHERE stage > 0
), turns(user_id, turn, outcome, balance) AS (
    SELECT user_id, 0::BIGINT, '', balance FROM due WHERE turn = 1
    UNION ALL
    SELECT w.user_id, d.turn,
        CASE WHEN listed <= 0 THEN 'error' WHEN price > 0 AND price > w.balance THEN 'suspended'
            ELSE 'charged' END AS result,
        w.balance - if(result = 'charged', price, 0)
    FROM turns w JOIN due d ON d.user_id = w.user_id AND d.turn = w.turn + 1
)
SELECT id AS subscription_id, user_id, outcome, price AS price_kopeks,
    CASE outcome WHEN 'charged' THEN 'active' WHEN 'suspended' THEN 'disabled' ELSE status END AS status,
    if(outcome = 'charged', greatest(end_date, now + INTERVAL 1 DAY), end_date) AS end_date,
        turns.balance AS balance_after
FROM clock, due JOIN turns USING (user_id, turn)
