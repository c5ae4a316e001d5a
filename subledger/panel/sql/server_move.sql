WITH move AS (
    SELECT list(squad.uuid ORDER BY id)[1] AS source, list(squad.uuid ORDER BY id)[2] AS target
    FROM shop_catalog WHERE kind = 'squad'
), moved AS (
    SELECT id, target, [uuid FOR uuid IN connected_squads IF uuid IS DISTINCT FROM source] AS rest,
        NOT list_contains(connected_squads, target) AS target_added
    FROM subscriptions, move
    WHERE status IN ('active', 'trial') AND source != target AND list_contains(connected_squads, source)
)
SELECT id AS subscription_id, if(target_added, list_append(rest, target), rest) AS connected_squads, target_added
FROM moved
