WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), panel AS (
    SELECT seq, event_name, sent_at, j->>'uuid' AS uuid, try_cast(j->>'telegramId' AS BIGINT) AS chat,
        j->>'email' AS email, j->>'status' AS status, nullif(trim(j->>'expireAt'), '') AS expire_text,
        try_cast(regexp_replace(expire_text, '([+-]\d\d:\d\d)(Z|[+-]\d\d:\d\d)$', '\1') AS TIMESTAMPTZ) AS expire_at,
        try_cast(j->>'trafficLimitBytes' AS BIGINT) AS limit_bytes,
        try_cast(j->>'usedTrafficBytes' AS BIGINT) AS used_bytes,
        try_cast(j->>'hwidDeviceLimit' AS INTEGER) AS devices,
        coalesce(j->>'$.activeInternalSquads[*].uuid', []) AS squads
    FROM (SELECT *, try_cast(payload AS JSON) AS j FROM panel_feed)
), records AS (
    SELECT *, coalesce(expire_at, now + INTERVAL 30 DAY) AS ends_at, coalesce(used_bytes, 0) / 2 ** 30 AS used_gb
    FROM panel, clock WHERE event_name = 'listing' AND uuid IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY uuid)
), matched AS (
    SELECT s.*, r.status AS theirs, used_gb, devices, now,
        if(theirs = 'ACTIVE' AND expire_text IS NOT NULL AND abs(epoch_us(ends_at) - epoch_us(end_date)) > 60e6,
            ends_at, end_date) AS new_end
    FROM subscriptions s JOIN records r ON r.uuid = s.panel_uuid
), unmatched AS (
    SELECT *, coalesce(
        (SELECT min(id) FROM app_users WHERE telegram_id = chat),
        (SELECT min(id) FROM app_users u
            WHERE email_verified AND lower(u.email) = nullif(lower(trim(r.email)), ''))) AS owner
    FROM records r WHERE NOT EXISTS (FROM subscriptions WHERE panel_uuid = r.uuid)
)
SELECT id::VARCHAR AS target, user_id,
    CASE WHEN theirs = 'ACTIVE' AND new_end > now THEN 'active'
        WHEN theirs IN ('LIMITED', 'DISABLED') THEN lower(theirs)
        WHEN new_end <= now THEN 'expired' ELSE status END AS status,
    new_end AS end_date,
    if(abs(used_gb - coalesce(traffic_used_gb, 0)) > 0.01, used_gb, coalesce(traffic_used_gb, 0)) AS traffic_used_gb,
    greatest(device_limit, devices, 1) AS device_limit
FROM matched
UNION ALL
SELECT 'new:' || uuid, owner, CASE WHEN ends_at <= now THEN 'expired' WHEN status = 'ACTIVE' THEN 'active'
    ELSE 'disabled' END,
    ends_at, used_gb, greatest(devices, 1)
FROM unmatched WHERE owner IS NOT NULL
