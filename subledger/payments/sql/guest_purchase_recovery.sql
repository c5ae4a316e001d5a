WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), guest_purchases AS (
    SELECT row_id, user_id, subscription_id,
        j->>'token' AS token,
        try_cast(j->>'amount_kopeks' AS BIGINT) AS amount_kopeks,
        j->>'payment_method' AS payment_method,
        j->>'status' AS status,
        try_cast(j->>'is_gift' AS BOOLEAN) AS is_gift,
        j->>'gift_recipient_type' AS gift_recipient_type,
        try_cast(j->>'retry_count' AS INTEGER) AS retry_count,
        try_cast(j->>'created_at' AS TIMESTAMPTZ) AS created_at,
        try_cast(j->>'paid_at' AS TIMESTAMPTZ) AS paid_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'guest_purchases')
), paid AS (
    SELECT callback_id, payment_method, amount_kopeks, try_cast(metadata_json AS JSON)->>'purchase_token' AS token
    FROM payment_callbacks
    WHERE (is_paid OR lower(status) IN ('completed', 'confirmed', 'paid', 'paid_over', 'succeeded', 'success'))
), actions AS (
    SELECT row_id AS purchase_id, if(p.amount_kopeks != c.amount_kopeks, 'amount_mismatch', 'mark_paid') AS action,
        callback_id
    FROM clock, guest_purchases p JOIN paid c USING (payment_method, token)
    WHERE status = 'pending' AND created_at < now - INTERVAL 10 MINUTE AND created_at > now - INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY callback_id) = 1
    UNION ALL
    SELECT row_id,
        CASE WHEN retry_count >= 20 THEN 'fail'
            WHEN status = 'paid' AND is_gift AND gift_recipient_type IS NULL THEN NULL
            WHEN status = 'pending_activation' AND user_id IS NULL THEN NULL
            WHEN paid_at IS NULL OR paid_at < now - to_minutes(if(status = 'paid', 5, 10)) THEN 'retry' END,
        NULL
    FROM clock, guest_purchases
    WHERE status IN ('paid', 'pending_activation') AND (paid_at IS NULL OR paid_at > now - INTERVAL 24 HOUR)
)
SELECT * FROM actions WHERE action IS NOT NULL
