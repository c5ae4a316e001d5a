WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), tiers(gb, kopeks) AS (
    VALUES (0, 0), (5, 2000), (10, 3500), (25, 7000), (50, 11000), (100, 15000), (250, 17000), (500, 19000),
        (1000, 19500)
), parts AS (
    SELECT id, unnest([traffic_limit_gb - coalesce(purchased_traffic_gb, 0), coalesce(purchased_traffic_gb, 0)]) AS size
    FROM subscriptions, clock WHERE status = 'active' AND end_date > now AND NOT is_trial AND traffic_limit_gb > 0
), priced AS (
    SELECT id, (SELECT coalesce(min(kopeks), 20000) FROM tiers WHERE gb >= size) AS price FROM parts
)
SELECT id AS subscription_id, sum(price)::BIGINT AS quota_kopeks, greatest(quota_kopeks, 99000) AS reset_kopeks
FROM priced GROUP BY id
