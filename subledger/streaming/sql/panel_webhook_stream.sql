WITH RECURSIVE daily_tariffs AS (SELECT id FROM shop_catalog WHERE kind = 'tariff' AND tariff.is_daily),
panel AS (
    SELECT seq, event_name, sent_at, j->>'uuid' AS uuid, try_cast(j->>'telegramId' AS BIGINT) AS chat,
        j->>'email' AS email, j->>'status' AS status, nullif(trim(j->>'expireAt'), '') AS expire_text,
        try_cast(regexp_replace(expire_text, '([+-]\d\d:\d\d)(Z|[+-]\d\d:\d\d)$', '\1') AS TIMESTAMPTZ) AS expire_at,
        try_cast(j->>'trafficLimitBytes' AS BIGINT) AS limit_bytes,
        try_cast(j->>'usedTrafficBytes' AS BIGINT) AS used_bytes,
        try_cast(j->>'hwidDeviceLimit' AS INTEGER) AS devices,
        coalesce(j->>'$.activeInternalSquads[*].uuid', []) AS squads
    FROM (SELECT *, try_cast(payload AS JSON) AS j FROM panel_feed)
), hooks AS (
    SELECT *, event_name = 'user.modified' AS modified, row_number() OVER sent AS turn,
        sent_at < lag(sent_at) OVER sent + INTERVAL 60 SECOND AS echo
    FROM panel
    WHERE sent_at IS NOT NULL AND event_name IN (
        'user.expired', 'user.disabled', 'user.limited', 'user.enabled', 'user.traffic_reset', 'user.modified')
    WINDOW sent AS (PARTITION BY uuid ORDER BY sent_at, seq)
), states(id, uuid, daily, turn, end_date, status, traffic_limit_gb, traffic_used_gb) AS (
    SELECT id, panel_uuid, coalesce(s.tariff_id IN (FROM daily_tariffs), false) AND NOT is_daily_paused, 0::BIGINT,
        end_date, status, traffic_limit_gb, traffic_used_gb
    FROM subscriptions s
    UNION ALL
    SELECT s.id, s.uuid, daily, h.turn, if(modified AND expire_at IS NOT NULL, expire_at, end_date) AS new_end,
        CASE WHEN event_name = 'user.expired' AND NOT daily THEN 'expired'
            WHEN event_name = 'user.disabled' AND NOT daily
                AND (echo AND s.status = 'active') IS NOT TRUE THEN 'disabled'
            WHEN event_name = 'user.limited' AND s.status IN ('active', 'trial') THEN 'limited'
            WHEN event_name IN ('user.enabled', 'user.traffic_reset') AND s.status IN ('disabled', 'limited')
                AND new_end > sent_at THEN 'active'
            WHEN modified AND h.status = 'DISABLED' THEN 'disabled'
            WHEN modified AND h.status = 'ACTIVE' AND new_end > sent_at THEN 'active'
            ELSE s.status END,
        if(modified AND limit_bytes IS NOT NULL, floor(limit_bytes / 2 ** 30)::INTEGER, traffic_limit_gb),
        CASE WHEN event_name = 'user.traffic_reset' THEN 0
            WHEN modified AND used_bytes IS NOT NULL THEN round_even(100 * used_bytes / 2 ** 30, 0) / 100
            ELSE traffic_used_gb END
    FROM states s JOIN hooks h ON h.uuid = s.uuid AND h.turn = s.turn + 1
)
SELECT id AS subscription_id, status, end_date, traffic_limit_gb, traffic_used_gb, turn AS event_count
FROM states WHERE turn > 0
QUALIFY turn = max(turn) OVER (PARTITION BY id)
