WITH wheel_spins AS (
    SELECT row_id, user_id, subscription_id,
        j->>'payment_type' AS payment_type,
        try_cast(j->>'payment_value_kopeks' AS BIGINT) AS payment_value_kopeks,
        try_cast(j->>'prize_value_kopeks' AS BIGINT) AS prize_value_kopeks
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'wheel_spins')
)
SELECT way AS payment_type, count(*) AS spins, coalesce(sum(payment_value_kopeks), 0)::BIGINT AS takings_kopeks,
    coalesce(sum(prize_value_kopeks), 0)::BIGINT AS payout_kopeks,
    if(takings_kopeks > 0, round_even(10000 * payout_kopeks / takings_kopeks, 0) / 100, 0) AS return_percent
FROM (SELECT *, unnest([coalesce(payment_type, '(none)'), 'all']) AS way FROM wheel_spins)
GROUP BY way
