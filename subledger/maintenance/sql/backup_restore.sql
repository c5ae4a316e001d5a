WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), records AS (
    SELECT row_id, user_id, try_cast(row_json AS JSON) AS j,
        if((j->>'telegram_id') IS NULL, NULL, coalesce(try_cast(j->>'telegram_id' AS BIGINT), 0)) AS chat,
        if((j->>'balance_kopeks') IS NULL, NULL, coalesce(try_cast(j->>'balance_kopeks' AS BIGINT), 0)) AS balance,
        lower(j->>'email_verified') IN ('true', '1', 'yes', 'on') AS verified,
        if((j->>'referred_by_id') IS NULL, NULL, coalesce(try_cast(j->>'referred_by_id' AS BIGINT), 0)) AS inviter,
        if((j->>'created_at') IS NULL, NULL, coalesce(try_cast(j->>'created_at' AS TIMESTAMPTZ), now)) AS created
    FROM backup_rows, clock WHERE table_name = 'users' AND user_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY user_id)
), accepted AS (
    FROM records r
    WHERE json_type(j) = 'OBJECT' AND NOT EXISTS (FROM app_users u WHERE u.telegram_id = r.chat AND u.id != r.user_id)
    QUALIFY chat IS NULL OR row_id = min(row_id) OVER (PARTITION BY chat)
), everyone AS (
    SELECT id FROM app_users UNION SELECT user_id FROM accepted
)
SELECT coalesce(u.id, r.user_id) AS user_id,
    CASE WHEN r.user_id IS NULL THEN 'untouched' WHEN a.user_id IS NULL THEN 'rejected'
        WHEN u.id IS NULL THEN 'inserted'
        ELSE 'updated' END AS action,
    if(json_exists(a.j, 'telegram_id'), a.chat, u.telegram_id) AS telegram_id,
    if(json_exists(a.j, 'balance_kopeks'), a.balance, u.balance_kopeks) AS balance_kopeks,
    if(json_exists(a.j, 'email_verified'), a.verified, u.email_verified) AS email_verified,
    if(json_exists(a.j, 'referred_by_id'), (SELECT id FROM everyone WHERE id = a.inviter), u.referred_by_id)
        AS referred_by_id,
    if(json_exists(a.j, 'created_at'), a.created, u.created_at) AS created_at
FROM app_users u FULL JOIN records r ON r.user_id = u.id LEFT JOIN accepted a ON a.user_id = r.user_id
