WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), user_roles AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'role_id' AS BIGINT) AS role_id,
        try_cast(j->>'is_active' AS BOOLEAN) AS is_active,
        try_cast(j->>'expires_at' AS TIMESTAMPTZ) AS expires_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'user_roles')
)
SELECT user_id, list_sort(list_distinct(list(title))) AS role_titles,
    list_sort(list_distinct(flatten(list(coalesce(admin_role.permissions, []))))) AS permissions,
    coalesce(max(admin_role.role_level), 0) AS top_level
FROM clock, user_roles a JOIN shop_catalog r ON r.kind = 'admin_role' AND r.id = a.role_id
WHERE user_id IS NOT NULL AND a.is_active AND r.is_active AND (expires_at IS NULL OR expires_at > now)
GROUP BY user_id
