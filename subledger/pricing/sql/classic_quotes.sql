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
), periods(period_days, price) AS (
    VALUES (14, 50000), (30, 99000), (60, 189000), (90, 269000), (180, 499000), (360, 899000)
), tiers(gb, kopeks) AS (
    VALUES (0, 0), (5, 2000), (10, 3500), (25, 7000), (50, 11000), (100, 15000), (250, 17000), (500, 19000),
        (1000, 19500)
), squad_prices AS (
    SELECT squad.uuid, first(squad.price_kopeks ORDER BY id) AS kopeks FROM shop_catalog WHERE kind = 'squad' GROUP BY 1
), squad_costs AS (
    SELECT id, sum(kopeks) AS squad_kopeks
    FROM (SELECT id, unnest(connected_squads) AS uuid FROM subscriptions) JOIN squad_prices USING (uuid) GROUP BY id
), plans AS (
    SELECT *, coalesce(squad_kopeks, 0) AS squads, 5000::BIGINT * greatest(device_limit - 1, 0) AS devices,
        if(coalesce(traffic_limit_gb, 0) = 0, 20000,
            (SELECT coalesce(min(kopeks), 20000) FROM tiers
                WHERE gb >= traffic_limit_gb - coalesce(purchased_traffic_gb, 0))
            + (SELECT coalesce(min(kopeks), 20000) FROM tiers WHERE gb >= coalesce(purchased_traffic_gb, 0))) AS traffic
    FROM subscriptions JOIN buyers USING (user_id) LEFT JOIN squad_costs USING (id) WHERE tariff_id IS NULL
), priced AS (
    SELECT id, period_days, offer, greatest(1, period_days // 30) AS span,
        price + span * (squads + devices + traffic) AS listed,
        listed - floor(price * least(greatest((period_discounts->>period_days::VARCHAR)::INTEGER, 0), 100) / 100)
            - span * (floor(squads * server_percent / 100) + floor(devices * device_percent / 100)
                + floor(traffic * traffic_percent / 100)) AS reduced
    FROM plans, periods
)
SELECT id AS subscription_id, period_days, listed::BIGINT AS list_kopeks,
    (reduced - floor(reduced * offer / 100))::BIGINT AS final_kopeks
FROM priced
