WITH poll_responses AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'poll_id' AS BIGINT) AS poll_id,
        try_cast(j->>'option_ids' AS BIGINT[]) AS option_ids,
        try_cast(j->>'completed_at' AS TIMESTAMPTZ) AS completed_at,
        try_cast(j->>'reward_given' AS BOOLEAN) AS reward_given
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'poll_responses')
), options AS (
    SELECT DISTINCT id, coalesce(poll.reward_kopeks, 0) AS reward, unnest(poll.option_ids) AS option_id
    FROM shop_catalog WHERE kind = 'poll'
)
SELECT id AS poll_id, option_id, count(*) FILTER (list_contains(option_ids, option_id)) AS votes,
    count(row_id) AS responses,
    count(completed_at) AS completed, reward * count(*) FILTER (reward_given) AS reward_kopeks
FROM options LEFT JOIN poll_responses r ON r.poll_id = id
WHERE option_id IS NOT NULL
GROUP BY id, option_id, reward
