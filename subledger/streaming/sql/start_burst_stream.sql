WITH bot_lines AS (
    SELECT line_no, trim(line_text, E' \t\r\n') AS whole,
        if(contains(whole[:50], ' | '), whole[instr(whole, ' | ') + 3:], whole) AS line,
        try_strptime(regexp_extract(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'), '%Y-%m-%d %H:%M:%S') AS logged_at
    FROM text_lines WHERE file_kind = 'bot'
), starts AS (
    SELECT logged_at,
        try_cast(regexp_extract(line, '📩 Сообщение от ID:(\d+): /start(\s|$)', 1) AS BIGINT) AS telegram_id
    FROM bot_lines WHERE logged_at IS NOT NULL AND telegram_id IS NOT NULL
), bursts AS (
    SELECT *, count(*) OVER (PARTITION BY telegram_id ORDER BY logged_at RANGE INTERVAL 59 SECOND PRECEDING) AS burst
    FROM starts
)
SELECT telegram_id, min(logged_at) FILTER (burst >= 3) AS first_flagged_at, max(burst) AS peak_burst, count(*) AS starts
FROM bursts GROUP BY telegram_id HAVING peak_burst >= 3
