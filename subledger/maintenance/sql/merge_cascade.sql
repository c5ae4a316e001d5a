WITH present AS (
    FROM app_users WHERE status IS DISTINCT FROM 'deleted' AND username != ''
), merges AS (
    SELECT p.id AS placeholder_id, min(k.id) AS keeper_id
    FROM present p JOIN present k ON lower(k.username) = lower(p.username) AND k.telegram_id IS NOT NULL
    WHERE p.auth_type = 'telegram' AND p.telegram_id IS NULL
    GROUP BY p.id
), records AS (
    SELECT table_name, row_id AS record_id, user_id, try_cast(try_cast(row_json AS JSON)->>(CASE table_name
        WHEN 'group_members' THEN 'promo_group_id' WHEN 'poll_responses' THEN 'poll_id'
        WHEN 'round_attempts' THEN 'round_id' END) AS BIGINT) AS subject
    FROM backup_rows WHERE table_name != 'users'
    UNION SELECT 'payment_callbacks', callback_id, user_id, NULL FROM payment_callbacks
    UNION SELECT 'campaign', id, partner_user_id, NULL FROM shop_catalog WHERE kind = 'campaign'
)
SELECT table_name, record_id, placeholder_id, keeper_id,
    CASE WHEN table_name = 'user_roles' THEN 'revoked' WHEN EXISTS (
        FROM records twin LEFT JOIN merges sibling ON sibling.placeholder_id = twin.user_id
        WHERE twin.table_name = r.table_name AND twin.subject = r.subject
            AND (twin.user_id = m.keeper_id OR sibling.keeper_id = m.keeper_id AND twin.user_id < m.placeholder_id)
    ) THEN 'duplicate' ELSE 'moved' END AS action
FROM records r JOIN merges m ON placeholder_id = user_id
