WITH firsts AS (
    SELECT kind, squad.uuid, title FROM shop_catalog WHERE squad.uuid IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY kind, squad.uuid)
), compared AS (
    SELECT coalesce(ours.uuid, theirs.uuid) AS squad_uuid,
        CASE WHEN ours.uuid IS NULL THEN 'added'
            WHEN theirs.uuid IS NOT NULL THEN if(ours.title IS DISTINCT FROM theirs.title, 'renamed', 'unchanged')
            WHEN ours.uuid IN (SELECT tariff.external_squad_uuid FROM shop_catalog WHERE kind = 'tariff') THEN 'kept'
            ELSE 'removed' END AS action,
        if(theirs.uuid IS NULL, ours.title, theirs.title) AS title
    FROM (FROM firsts WHERE kind = 'squad') ours
    FULL JOIN (FROM firsts WHERE kind = 'panel_squad') theirs ON ours.uuid = theirs.uuid
)
SELECT *,
    (SELECT count(*) FROM subscriptions WHERE action = 'removed' AND list_contains(connected_squads, squad_uuid))
        AS subscriptions_changed,
    (SELECT count(*) FROM shop_catalog
        WHERE action = 'removed' AND kind = 'tariff' AND list_contains(tariff.allowed_squads, squad_uuid))
            AS tariffs_changed
FROM compared
