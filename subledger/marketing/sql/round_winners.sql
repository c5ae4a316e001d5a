WITH round_attempts AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'round_id' AS BIGINT) AS round_id,
        j->>'answer' AS answer,
        try_cast(j->>'created_at' AS TIMESTAMPTZ) AS created_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'round_attempts')
), first_tries AS (
    FROM round_attempts WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY round_id, user_id ORDER BY created_at, row_id) = 1
)
SELECT round_id, row_number() OVER (PARTITION BY round_id ORDER BY created_at, row_id)::INTEGER AS place, user_id,
    created_at AS attempted_at
FROM first_tries JOIN shop_catalog ON kind = 'game_round' AND id = round_id
WHERE game_round.solution != '' AND lower(trim(answer, E' \t\r\n')) = lower(trim(game_round.solution, E' \t\r\n'))
QUALIFY place <= coalesce(game_round.max_winners, 1)
