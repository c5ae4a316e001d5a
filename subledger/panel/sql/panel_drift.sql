WITH panel AS (
    SELECT seq, event_name, sent_at, j->>'uuid' AS uuid, try_cast(j->>'telegramId' AS BIGINT) AS chat,
        j->>'email' AS email, j->>'status' AS status, nullif(trim(j->>'expireAt'), '') AS expire_text,
        try_cast(regexp_replace(expire_text, '([+-]\d\d:\d\d)(Z|[+-]\d\d:\d\d)$', '\1') AS TIMESTAMPTZ) AS expire_at,
        try_cast(j->>'trafficLimitBytes' AS BIGINT) AS limit_bytes,
        try_cast(j->>'usedTrafficBytes' AS BIGINT) AS used_bytes,
        try_cast(j->>'hwidDeviceLimit' AS INTEGER) AS devices,
        coalesce(j->>'$.activeInternalSquads[*].uuid', []) AS squads
    FROM (SELECT *, try_cast(payload AS JSON) AS j FROM panel_feed)
), listed AS (
    FROM panel WHERE event_name = 'listing'
), candidates AS (
    SELECT s.*, (SELECT min(seq) FROM listed WHERE uuid = s.panel_uuid) AS by_uuid,
        (SELECT min(seq) FROM listed WHERE chat = u.telegram_id) AS by_chat,
        (SELECT min(seq) FROM listed WHERE listed.email = u.email) AS by_email
    FROM subscriptions s LEFT JOIN app_users u ON u.id = s.user_id
), compared AS (
    SELECT s.id, seq, abs(epoch_us(end_date) - epoch_us(expire_at)) / 1e6 AS gap,
        CASE seq WHEN by_uuid THEN 'uuid' WHEN by_chat THEN 'telegram_id' WHEN by_email THEN 'email'
            ELSE 'none' END AS matched_by,
        if(seq IS NULL, [if(s.status IN ('disabled', 'limited'), NULL, 'missing')], [
            if(coalesce(device_limit, 0) != coalesce(devices, 0), 'devices', NULL),
            if(gap > 3600 AND NOT abs(gap - 10800) < 300, 'end_date', NULL),
            if(abs(coalesce(traffic_limit_gb, 0) - coalesce(limit_bytes, 0) / 2 ** 30) > 1, 'limit', NULL),
            if(list_sort(list_distinct(coalesce(connected_squads, []))) != list_sort(list_distinct(squads)), 'squads',
                NULL),
            if((s.status IN ('active', 'trial')) != (upper(p.status) = 'ACTIVE'), 'status', NULL),
            if(abs(coalesce(traffic_used_gb, 0) - coalesce(used_bytes, 0) / 2 ** 30) > 0.5, 'usage', NULL)]) AS tests
    FROM candidates s LEFT JOIN listed p ON seq = coalesce(by_uuid, by_chat, by_email)
)
SELECT id AS subscription_id, matched_by, seq, list_sort(list_distinct(tests)) AS findings
FROM compared WHERE len(findings) > 0
