WITH bad AS (
    SELECT id, string_split(email, '@') AS parts, string_split(parts[2], '.') AS host FROM app_users
    WHERE NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
)
SELECT id AS user_id, 'bad_email' AS problem,
    if(len(parts) != 2, '***',
        parts[1][:1] || '***@' || if(host[1] = '', '***', host[1][:1] || '***.' || if(len(host) > 1, host[-1], '')))
        AS masked_email
FROM bad
UNION ALL
SELECT id, 'bad_username', NULL FROM app_users WHERE NOT regexp_full_match(ltrim(username, '@'), '[A-Za-z0-9_]{5,32}')
UNION ALL
SELECT id, 'markup_in_name', NULL FROM app_users
WHERE regexp_matches(first_name, '[<>]') OR regexp_matches(last_name, '[<>]')
