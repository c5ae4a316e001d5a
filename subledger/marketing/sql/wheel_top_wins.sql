WITH wheel_spins AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'prize_id' AS BIGINT) AS prize_id,
        try_cast(j->>'prize_value_kopeks' AS BIGINT) AS prize_value_kopeks,
        try_cast(j->>'created_at' AS TIMESTAMPTZ) AS created_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'wheel_spins')
)
SELECT row_id AS spin_id, user_id, prize_id, prize_value_kopeks, created_at
FROM wheel_spins WHERE prize_value_kopeks > 0
ORDER BY prize_value_kopeks DESC, row_id LIMIT 10
