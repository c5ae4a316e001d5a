WITH clicks AS (
    SELECT event_id, ts, user_id, try_cast(props AS JSON)->>'k' AS button_id
    FROM events WHERE event_type = 'click' AND button_id IS NOT NULL
), resolved AS (
    SELECT *, coalesce(
        (SELECT min(id) FROM app_users WHERE telegram_id = user_id), (SELECT id FROM app_users WHERE id = user_id))
            AS known
    FROM clicks
)
SELECT button_id, count(*) AS clicks_total, count(*) FILTER (ts >= '2024-01-30 00:00:00') AS clicks_today,
    count(*) FILTER (ts >= '2024-01-23 23:59:59') AS clicks_7d,
        count(*) FILTER (ts >= '2023-12-31 23:59:59') AS clicks_30d,
    count(DISTINCT known) AS known_users, max(ts) AS last_click_at
FROM resolved GROUP BY button_id
