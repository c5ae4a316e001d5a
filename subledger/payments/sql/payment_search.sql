WITH latest AS (
    SELECT *, CASE WHEN (is_paid
        OR lower(status) IN ('completed', 'confirmed', 'paid', 'paid_over', 'succeeded', 'success')) THEN 'paid'
            WHEN lower(status) IN ('cancel', 'canceled', 'cancelled', 'declined', 'error', 'expired', 'fail',
                'failed', 'amount_mismatch') THEN 'cancelled'
            ELSE 'pending' END AS state
    FROM payment_callbacks WHERE external_id != ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY payment_method, external_id ORDER BY event_at DESC NULLS LAST, callback_id DESC)
), searched AS (
    SELECT unnest([
            if(username ILIKE '%vinki%', '@vinki', NULL), if(telegram_id = 9002654435761, '9002654435761', NULL),
            if(email ILIKE '%b@post.example%', 'b@post.example', NULL), if(external_id ILIKE '%ab1%', 'ab1', NULL)
        ]) AS search_text,
        payment_method, external_id, user_id, amount_kopeks, state, event_at
    FROM latest LEFT JOIN app_users ON id = user_id
)
SELECT * FROM searched WHERE search_text IS NOT NULL
