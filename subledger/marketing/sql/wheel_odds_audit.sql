WITH wheel_spins AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'prize_id' AS BIGINT) AS prize_id,
        try_cast(j->>'payment_value_kopeks' AS BIGINT) AS payment_value_kopeks,
        try_cast(j->>'prize_value_kopeks' AS BIGINT) AS prize_value_kopeks
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'wheel_spins')
), prizes AS (
    SELECT id, if(is_active AND prize.manual_probability > 0, prize.manual_probability, 0) AS manual,
        CASE WHEN is_active IS NOT TRUE OR manual > 0 THEN 0
            WHEN prize.value_kopeks > 0 THEN greatest(0.01, 1040 / prize.value_kopeks) ELSE 1 END AS weight
    FROM shop_catalog WHERE kind = 'prize'
), odds AS (
    SELECT id, manual + if(weight = 0, 0, greatest(0, 1 - sum(manual) OVER ()) * weight / sum(weight) OVER ()) AS chance
    FROM prizes
), results AS (
    SELECT id, chance, count(row_id) AS spins, coalesce(sum(payment_value_kopeks), 0)::BIGINT AS takings_kopeks,
        coalesce(sum(prize_value_kopeks), 0)::BIGINT AS payout_kopeks
    FROM odds LEFT JOIN wheel_spins ON prize_id = id GROUP BY id, chance
)
SELECT id AS prize_id, spins, takings_kopeks, payout_kopeks,
    coalesce(spins / nullif(sum(spins) OVER (), 0), 0) AS observed_share,
    coalesce(chance / nullif(sum(chance) OVER (), 0), 0) AS expected_share,
    coalesce(100 * sum(payout_kopeks) OVER () / nullif(sum(takings_kopeks) OVER (), 0), 0) AS return_percent
FROM results
