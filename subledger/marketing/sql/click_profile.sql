WITH clicks AS (
    SELECT event_id, ts, user_id, try_cast(props AS JSON)->>'k' AS button_id
    FROM events WHERE event_type = 'click' AND button_id IS NOT NULL
), slots AS (
    SELECT 'hour' AS grain, unnest(range(24))::INTEGER AS slot UNION ALL SELECT 'weekday', unnest(range(7))::INTEGER
)
SELECT button_id, grain, slot, count(*) FILTER (slot = if(grain = 'hour', hour(ts), isodow(ts) - 1)) AS click_count
FROM clicks, slots WHERE ts >= '2023-12-31 23:59:59'
GROUP BY button_id, grain, slot
