WITH group_members AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'promo_group_id' AS BIGINT) AS promo_group_id
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'group_members')
)
SELECT g.id AS promo_group_id, title,
    (SELECT count(DISTINCT user_id) FROM group_members m WHERE m.promo_group_id = g.id) AS members,
    (SELECT count(*) FROM app_users u WHERE u.promo_group_id = g.id) AS primary_users
FROM shop_catalog g WHERE kind = 'promo_group'
