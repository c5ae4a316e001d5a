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
    SELECT *, coalesce(expire_at, '2024-02-29 23:59:59+00') AS ends_at FROM panel
    WHERE event_name = 'listing' AND chat IS NOT NULL
)
SELECT chat AS telegram_id, uuid AS panel_uuid, status, ends_at AS expire_at, limit_bytes, used_bytes,
    devices AS device_limit, squads, count(*) OVER (PARTITION BY chat) AS records
FROM listed
QUALIFY 1 = row_number() OVER (
    PARTITION BY chat
        ORDER BY expire_text IS NULL, ends_at DESC, (upper(status) IN ('ACTIVE', 'TRIAL')) IS NOT TRUE, seq)
