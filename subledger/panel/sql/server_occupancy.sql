SELECT c.id AS squad_id, count(s.id) AS running, count(*) FILTER (is_trial) AS trials,
    count(DISTINCT user_id) AS running_users,
    if(c.squad.max_users > 0, round_even(1000 * running / c.squad.max_users, 0) / 10, NULL) AS capacity_percent
FROM (FROM shop_catalog WHERE kind = 'squad') c
LEFT JOIN subscriptions s ON s.status IN ('active', 'trial') AND list_contains(connected_squads, c.squad.uuid)
GROUP BY c.id, c.squad.max_users
