WITH clicks AS (
    SELECT event_id, ts, user_id, try_cast(props AS JSON)->>'k' AS button_id
    FROM events WHERE event_type = 'click' AND button_id IS NOT NULL
), counted AS (
    SELECT button_id, count(*) FILTER (ts >= '2024-01-23 23:59:59') AS clicks,
        count(*) FILTER (ts < '2024-01-23 23:59:59') AS previous_clicks, histogram(ts::DATE) AS by_date
    FROM clicks WHERE ts >= '2024-01-16 23:59:59' GROUP BY button_id
)
SELECT button_id, clicks, previous_clicks,
    [coalesce(by_date[DATE '2024-01-24' + n::INTEGER], 0)::BIGINT FOR n IN range(7)] AS daily_clicks,
    if(previous_clicks = 0, 0, round_even(10000 * (clicks - previous_clicks) / previous_clicks, 0) / 100)
        AS change_percent,
    CASE sign(clicks - previous_clicks) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'stable' END AS trend
FROM counted
