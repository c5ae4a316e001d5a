WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), tickets AS (
    SELECT row_id, user_id, subscription_id,
        j->>'status' AS status,
        try_cast(j->>'updated_at' AS TIMESTAMPTZ) AS updated_at,
        try_cast(j->>'last_sla_reminder_at' AS TIMESTAMPTZ) AS last_sla_reminder_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'tickets')
), withdrawals AS (
    SELECT row_id, user_id, subscription_id,
        j->>'status' AS status,
        try_cast(j->>'amount_kopeks' AS BIGINT) AS amount_kopeks,
        try_cast(j->>'created_at' AS TIMESTAMPTZ) AS created_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'withdrawals')
)
SELECT 'ticket' AS queue, row_id AS record_id, user_id,
    floor((epoch_us(now) - epoch_us(updated_at)) / 60e6)::BIGINT AS waited_minutes, NULL::BIGINT AS amount_kopeks
FROM tickets, clock
WHERE status = 'open' AND updated_at <= now - INTERVAL 5 MINUTE
    AND (last_sla_reminder_at IS NULL OR last_sla_reminder_at <= now - INTERVAL 15 MINUTE)
UNION ALL
SELECT 'withdrawal', row_id, user_id, floor((epoch_us(now) - epoch_us(created_at)) / 60e6)::BIGINT, amount_kopeks
FROM withdrawals, clock WHERE status = 'pending'
