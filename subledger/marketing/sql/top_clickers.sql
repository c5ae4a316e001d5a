WITH clicks AS (
    SELECT event_id, ts, user_id, try_cast(props AS JSON)->>'k' AS button_id
    FROM events WHERE event_type = 'click' AND button_id IS NOT NULL
)
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INTEGER AS place, user_id, count(*) AS click_count,
    max(ts) AS last_click_at, list(button_id ORDER BY ts DESC, event_id DESC, button_id)[:50] AS recent_buttons
FROM clicks WHERE user_id IS NOT NULL AND ts >= '2023-12-31 23:59:59'
GROUP BY user_id
QUALIFY place <= 10
