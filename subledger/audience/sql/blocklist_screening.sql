WITH lines AS (
    SELECT line_no, file_kind, trim(line_text, E' \t\r\n') AS line FROM text_lines WHERE line != '' AND line[1] != '#'
), halves AS (
    SELECT line_no,
        if(contains(line, '#'), regexp_extract(line, '^([-+]?\d+)\s*#\s*(.*)', ['chat', 'rest']),
            regexp_extract(line, '^([-+]?\d+)(?:\s+|$)(.*)', ['chat', 'rest'])) AS half
    FROM lines WHERE file_kind = 'blocklist'
), entries AS (
    SELECT line_no, try_cast(half.chat AS BIGINT) AS chat,
        lower(ltrim(regexp_extract(half.rest, '^@\S*'), '@')) AS handle,
        nullif(regexp_replace(half.rest, '^@\S*\s*', ''), '') AS reason
    FROM halves WHERE chat IS NOT NULL
), screened AS (
    SELECT id, (SELECT min(line_no) FROM entries WHERE chat = telegram_id) AS by_id,
        (SELECT min(line_no) FROM entries WHERE handle != '' AND handle = lower(ltrim(username, '@'))) AS by_handle,
        (lower(regexp_extract(email, '@([^@]*)$', 1)) IN (SELECT lower(line) FROM lines
            WHERE file_kind = 'domains')) IS TRUE
            AS disposable_email
    FROM app_users
)
SELECT id AS user_id, CASE line_no WHEN by_id THEN 'id' WHEN by_handle THEN 'handle' ELSE 'none' END AS matched_by,
    reason,
    disposable_email
FROM screened LEFT JOIN entries ON line_no = coalesce(by_id, by_handle)
WHERE line_no IS NOT NULL OR disposable_email
