WITH nodes AS (
    SELECT 'user' AS node_kind, id, telegram_id, unnest([first_name, last_name, username, email]) AS field
    FROM app_users
    WHERE referred_by_id IS NOT NULL OR id IN (SELECT referred_by_id FROM app_users)
        OR id IN (SELECT user_id FROM campaign_registrations)
    UNION ALL SELECT 'campaign', id, NULL, title FROM shop_catalog WHERE kind = 'campaign'
)
SELECT DISTINCT search_text, node_kind, id AS node_id
FROM nodes, (SELECT unnest(['vinki', 'ЗЕНТОР', '@UNI.example', 'x_', '100%', '9002654435761']) AS search_text)
WHERE contains(lower(field), lower(search_text)) OR search_text IN (id::VARCHAR, telegram_id::VARCHAR)
