WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), traffic_packs AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'traffic_gb' AS INTEGER) AS traffic_gb,
        try_cast(j->>'expires_at' AS TIMESTAMPTZ) AS expires_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'traffic_packs')
), packs AS (
    SELECT subscription_id, sum(coalesce(traffic_gb, 0)) FILTER (expires_at <= now) AS expired_gb,
        min(expires_at) FILTER (expires_at > now) AS next_reset_at
    FROM traffic_packs, clock GROUP BY subscription_id
), quotas AS (
    SELECT packs.*, coalesce(s.purchased_traffic_gb, 0) AS bought, coalesce(s.traffic_limit_gb, 0) - bought AS base,
        coalesce(t.tariff.traffic_limit_gb, 0) AS tariff_gb
    FROM packs JOIN subscriptions s ON s.id = subscription_id
    LEFT JOIN shop_catalog t ON t.kind = 'tariff' AND t.id = s.tariff_id
    WHERE expired_gb IS NOT NULL
)
SELECT subscription_id, least(expired_gb, bought)::BIGINT AS removed_gb, bought - removed_gb AS purchased_traffic_gb,
    greatest(0, if(base < 0, tariff_gb, base)) + purchased_traffic_gb AS traffic_limit_gb, next_reset_at
FROM quotas
