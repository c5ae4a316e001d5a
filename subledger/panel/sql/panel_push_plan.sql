WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), owned AS (
    SELECT s.*, telegram_id, email, EXISTS (
        FROM panel_feed
        WHERE event_name = 'listing' AND (try_cast(payload AS JSON)->>'uuid') = nullif(s.panel_uuid, '')
    ) AS listed
    FROM subscriptions s JOIN app_users u ON u.id = s.user_id
)
SELECT s.id AS subscription_id,
    CASE WHEN NOT listed THEN 'create' WHEN s.id = max(s.id) OVER (PARTITION BY s.panel_uuid) THEN 'update'
        ELSE 'superseded' END AS action,
    if(listed, s.panel_uuid, NULL) AS panel_uuid,
    if(status IN ('active', 'trial') AND end_date > now, 'ACTIVE', 'DISABLED') AS panel_status,
    greatest(end_date, now + INTERVAL 1 MINUTE) AS expire_at,
    if(traffic_limit_gb > 0, traffic_limit_gb::BIGINT << 30, 0) AS limit_bytes,
    if(device_limit > 0, device_limit, NULL) AS device_limit,
    coalesce(connected_squads, []) AS squads,
    nullif(t.tariff.external_squad_uuid, '') AS external_squad_uuid,
    telegram_id, email
FROM clock, owned s LEFT JOIN shop_catalog t ON t.kind = 'tariff' AND t.id = s.tariff_id
