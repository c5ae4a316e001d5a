WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), running AS (
    SELECT s.*, balance_kopeks, try_cast(notification_settings AS JSON) AS wishes
    FROM subscriptions s JOIN app_users u ON u.id = s.user_id
    WHERE s.status IN ('active', 'trial') AND telegram_id IS NOT NULL
)
SELECT 'quota' AS warning, id AS subject_id, user_id,
    coalesce(traffic_used_gb, 0) / nullif(traffic_limit_gb, 0) * 100 AS observed,
    least(99, greatest(50, coalesce(try_cast(wishes->>'traffic_warning_percent' AS BIGINT), 80))) AS threshold
FROM running
WHERE traffic_limit_gb > 0 AND observed >= threshold
    AND try_cast(wishes->>'traffic_warning_enabled' AS BOOLEAN) IS NOT FALSE
UNION
SELECT 'low_balance', user_id, user_id, coalesce(balance_kopeks, 0) AS observed,
    greatest(0, coalesce(try_cast(wishes->>'balance_low_threshold' AS BIGINT), 100)) AS threshold
FROM running, clock
WHERE try_cast(wishes->>'balance_low_enabled' AS BOOLEAN) AND autopay_enabled AND end_date <= now + INTERVAL 3 DAY
    AND observed < threshold
