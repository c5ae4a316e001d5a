WITH open_statuses(gateway, statuses) AS (VALUES
    ('yookassa', ['pending', 'waiting_for_capture']), ('cryptobot', ['active']), ('pal24', ['new', 'process']),
    ('mulenpay', ['created', 'processing', 'hold']), ('platega', ['pending', 'inprogress', 'in_progress']),
    ('cloudpayments', ['pending', 'authorized']), ('freekassa', ['pending', 'created', 'processing']),
    ('kassa_ai', ['pending', 'created', 'processing']), ('severpay', ['pending', 'processing']), ('riopay', ['pending'])
), latest AS (
    SELECT *, count(*) OVER (PARTITION BY payment_method, external_id) AS callbacks,
        CASE WHEN (is_paid OR lower(status) IN ('completed', 'confirmed', 'paid', 'paid_over', 'succeeded', 'success'))
            THEN 'paid'
            WHEN lower(status) IN ('cancel', 'canceled', 'cancelled', 'declined', 'error', 'expired', 'fail',
                'failed', 'amount_mismatch') THEN 'cancelled'
            ELSE 'pending' END AS state
    FROM (SELECT DISTINCT * FROM payment_callbacks WHERE external_id != '')
    QUALIFY row_number() OVER (PARTITION BY payment_method, external_id
        ORDER BY event_at DESC NULLS LAST, callback_id DESC) = 1
)
SELECT payment_method, external_id, user_id, amount_kopeks, status, event_at, callbacks, state,
    (state = 'pending' AND event_at >= '2024-01-29 23:59:59+00' AND (
        list_contains(statuses, lower(status)) OR payment_method = 'heleket'
        OR payment_method = 'wata' AND lower(status) IS DISTINCT FROM 'closed')) IS TRUE AS needs_check
FROM latest LEFT JOIN open_statuses ON gateway = payment_method
