WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now),
daily_tariffs AS (SELECT id FROM shop_catalog WHERE kind = 'tariff' AND tariff.is_daily),
timed AS (
    SELECT s.*, (status = 'active' AND end_date <= now - INTERVAL 5 MINUTE
        AND (last_webhook_update_at > now - INTERVAL 60 SECOND) IS NOT TRUE
        AND NOT (coalesce(s.tariff_id IN (FROM daily_tariffs), false) AND NOT is_daily_paused)) IS TRUE AS overdue
    FROM subscriptions s, clock
), checked AS (
    SELECT *, (NOT overdue AND status IN ('active', 'trial', 'limited') AND tariff_id IS NOT NULL) IS TRUE AS holding,
        holding AND 1 < row_number() OVER (PARTITION BY user_id, tariff_id, holding
            ORDER BY created_at DESC NULLS LAST, id DESC)
            AS surplus
    FROM timed
)
SELECT id, if(overdue OR surplus, 'expired', status) AS status,
    if(traffic_limit_gb < 0, 0, traffic_limit_gb) AS traffic_limit_gb,
    if(traffic_used_gb < 0, 0, traffic_used_gb) AS traffic_used_gb,
        if(device_limit <= 0, 1, device_limit) AS device_limit,
    list_sort(list_distinct([
        if(overdue, 'overdue', NULL), if(surplus, 'duplicate', NULL),
            if(c.traffic_limit_gb < 0, 'negative_limit', NULL),
        if(c.traffic_used_gb < 0, 'negative_usage', NULL), if(c.device_limit <= 0, 'no_devices', NULL),
        if(connected_squads IS NULL, 'null_squads', NULL)])) AS issues
FROM checked c
