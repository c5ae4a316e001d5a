WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), panel AS (
    SELECT seq, event_name, sent_at, j->>'uuid' AS uuid, try_cast(j->>'telegramId' AS BIGINT) AS chat,
        j->>'email' AS email, j->>'status' AS status, nullif(trim(j->>'expireAt'), '') AS expire_text,
        try_cast(regexp_replace(expire_text, '([+-]\d\d:\d\d)(Z|[+-]\d\d:\d\d)$', '\1') AS TIMESTAMPTZ) AS expire_at,
        try_cast(j->>'trafficLimitBytes' AS BIGINT) AS limit_bytes,
        try_cast(j->>'usedTrafficBytes' AS BIGINT) AS used_bytes,
        try_cast(j->>'hwidDeviceLimit' AS INTEGER) AS devices,
        coalesce(j->>'$.activeInternalSquads[*].uuid', []) AS squads
    FROM (SELECT *, try_cast(payload AS JSON) AS j FROM panel_feed)
), accounts AS (
    SELECT *, coalesce(expire_at, now + INTERVAL 30 DAY) AS ends_at, coalesce(used_bytes, 0) / 2 ** 30 AS used_gb,
        (SELECT min(id) FROM app_users WHERE telegram_id = chat) AS owner
    FROM panel, clock WHERE event_name = 'listing' AND chat IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY chat
        ORDER BY expire_text IS NULL, ends_at DESC, (upper(status) IN ('ACTIVE', 'TRIAL')) IS NOT TRUE, seq)
), main AS (
    FROM subscriptions
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY
        list_position(['active', 'trial'], status) NULLS LAST, end_date DESC, created_at DESC NULLS LAST, id DESC)
), matched AS (
    SELECT a.* RENAME (status AS theirs), s.*,
        if(s.id IS NULL OR a.status = 'ACTIVE' AND expire_text IS NOT NULL
            AND abs(epoch_us(ends_at) - epoch_us(end_date)) > 60e6, ends_at, end_date) AS new_end
    FROM accounts a LEFT JOIN main s ON s.user_id = owner
    WHERE (last_webhook_update_at > now - INTERVAL 60 SECOND) IS NOT TRUE
)
SELECT chat AS telegram_id,
    coalesce(owner, (SELECT greatest(max(id), 0) FROM app_users) + row_number() OVER (PARTITION BY owner ORDER BY chat))
        AS user_id,
    owner IS NULL AS is_new_user, id AS subscription_id,
    CASE WHEN theirs = 'ACTIVE' AND new_end > now THEN 'active'
        WHEN id IS NULL THEN if(new_end <= now, 'expired', 'disabled')
        WHEN theirs IN ('LIMITED', 'DISABLED') THEN lower(theirs)
        WHEN new_end <= now AND status IS DISTINCT FROM 'active' THEN 'expired' ELSE status END AS status,
    new_end AS end_date,
    if(id IS NULL OR abs(used_gb - coalesce(traffic_used_gb, 0)) > 0.01, used_gb, coalesce(traffic_used_gb, 0))
        AS traffic_used_gb,
    greatest(device_limit, devices, 1) AS device_limit
FROM matched
