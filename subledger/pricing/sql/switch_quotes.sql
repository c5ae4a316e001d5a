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
), rates AS (
    SELECT *, list_min([p FOR p IN periods IF p > 0]) AS shortest, coalesce(shortest, 1) AS d,
        coalesce((prices->>shortest::VARCHAR)::BIGINT, 0) AS price
    FROM tariffs
), running AS (
    SELECT *, ((epoch_us(end_date) - epoch_us(now)) // 86400000000) AS n
    FROM clock, subscriptions JOIN buyers USING (user_id) WHERE status = 'active' AND NOT is_trial AND end_date > now
), moves AS (
    SELECT s.id, b.tariff_id, offer, period_discounts,
        CASE WHEN a.is_daily AND b.is_daily THEN 0 WHEN b.is_daily THEN coalesce(b.tariff.daily_price_kopeks, 0)
            WHEN a.is_daily THEN b.price
            ELSE greatest(0, (b.price * a.d - a.price * b.d) * n // (b.d * a.d)) END AS raw,
        CASE WHEN b.is_daily THEN if(n = 0, 30, n) WHEN a.is_daily THEN b.d
            ELSE coalesce(list_min([[abs(p - n), p] FOR p IN a.periods])[2], 30) END AS span
    FROM running s JOIN rates a USING (tariff_id) JOIN rates b ON b.is_active AND b.tariff_id != a.tariff_id
), reduced AS (
    SELECT *, raw - floor(raw * least(greatest((period_discounts->>span::VARCHAR)::INTEGER, 0), 100) / 100) AS rest
    FROM moves
)
SELECT id AS subscription_id, tariff_id AS new_tariff_id, raw AS raw_kopeks,
    (rest - floor(rest * offer / 100))::BIGINT AS final_kopeks
FROM reduced
