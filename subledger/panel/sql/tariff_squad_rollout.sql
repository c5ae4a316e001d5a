WITH lists AS (
    SELECT s.id AS subscription_id, tariff_id,
        if(len(t.tariff.allowed_squads) > 0, t.tariff.allowed_squads, (
            SELECT coalesce(list_sort(list(DISTINCT squad.uuid)), [])
            FROM shop_catalog WHERE kind = 'squad' AND is_active AND squad.uuid != ''
        )) AS squads,
        coalesce(connected_squads, []) AS old,
        (s.user_id IN (SELECT id FROM app_users) AND s.panel_uuid != '') IS TRUE AS queued
    FROM subscriptions s JOIN shop_catalog t ON t.kind = 'tariff' AND t.id = s.tariff_id
    WHERE status IN ('active', 'trial')
)
SELECT subscription_id, tariff_id, squads,
    list_sort(list_distinct([uuid FOR uuid IN squads IF NOT list_contains(old, uuid)])) AS added,
    list_sort(list_distinct([uuid FOR uuid IN old IF NOT list_contains(squads, uuid)])) AS removed,
    queued
FROM lists
