WITH open_squads AS (
    SELECT u.id AS user_id, c.id, (coalesce(c.squad.current_users, 0) >= c.squad.max_users) IS TRUE AS is_full
    FROM app_users u JOIN shop_catalog c ON kind = 'squad' AND is_active
    WHERE promo_group_id IS NULL OR list_contains(c.squad.allowed_groups, promo_group_id)
)
SELECT u.id AS user_id,
    (SELECT coalesce(list(id ORDER BY id), []) FROM shop_catalog
        WHERE kind = 'tariff' AND is_active
            AND (coalesce(len(tariff.allowed_groups), 0) = 0 OR list_contains(tariff.allowed_groups, u.promo_group_id)))
        AS tariff_ids,
    (SELECT coalesce(list(id ORDER BY id) FILTER (NOT is_full), list(id ORDER BY id), []) FROM open_squads s
        WHERE s.user_id = u.id) AS squad_ids
FROM app_users u
