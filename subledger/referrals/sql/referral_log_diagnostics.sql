WITH bot_lines AS (
    SELECT line_no, trim(line_text, E' \t\r\n') AS whole,
        if(contains(whole[:50], ' | '), whole[instr(whole, ' | ') + 3:], whole) AS line,
        try_strptime(regexp_extract(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'), '%Y-%m-%d %H:%M:%S') AS logged_at
    FROM text_lines WHERE file_kind = 'bot'
), found AS (
    SELECT line_no, logged_at,
        regexp_extract(line, '📩 Сообщение от ID:(\d+): /start (ref[\pL\pN_]+)', ['chat', 'code']) AS typed,
        regexp_extract(line, '💾 Сохранен start payload ''(ref[\pL\pN_]+)'' для пользователя (\d+)', ['code', 'chat'])
            AS saved,
        try_cast(if(typed['chat'] != '', typed['chat'], saved['chat']) AS BIGINT) AS chat,
        regexp_replace(if(typed['chat'] != '', typed['code'], saved['code']), '^ref_ref', 'ref') AS code
    FROM bot_lines WHERE logged_at IS NOT NULL
), last_clicks AS (
    SELECT chat, logged_at, code, (SELECT min(id) FROM app_users WHERE telegram_id = chat) AS user_id,
        (SELECT min(id) FROM app_users WHERE referral_code = code) AS referrer_id
    FROM found WHERE chat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY chat ORDER BY logged_at DESC, line_no DESC) = 1
)
SELECT chat AS telegram_id, logged_at AS clicked_at, code AS referral_code, user_id, referrer_id,
    CASE WHEN user_id IS NULL THEN 'not_registered' WHEN created_at < logged_at THEN NULL
        WHEN referred_by_id IS NULL THEN 'no_referrer'
            WHEN referred_by_id != referrer_id THEN 'wrong_referrer' END AS reason,
    (user_id != referrer_id) IS TRUE AS repairable
FROM last_clicks LEFT JOIN app_users ON id = user_id
WHERE reason IS NOT NULL
