WITH latest AS (
    SELECT payment_method, coalesce(amount_kopeks, 0) AS kopeks,
        CASE WHEN (is_paid OR lower(status) IN ('completed', 'confirmed', 'paid', 'paid_over', 'succeeded', 'success'))
            THEN 'paid'
            WHEN lower(status) IN ('cancel', 'canceled', 'cancelled', 'declined', 'error', 'expired', 'fail',
                'failed', 'amount_mismatch') THEN 'cancelled'
            ELSE 'pending' END AS state,
        (try_cast(metadata_json AS JSON)->>'type') IS DISTINCT FROM 'guest_purchase' AND NOT EXISTS (
            FROM ledger_entries l WHERE l.payment_method = c.payment_method AND l.external_id = c.external_id) AS absent
    FROM payment_callbacks c WHERE external_id != ''
    QUALIFY row_number() OVER (PARTITION BY payment_method, external_id
        ORDER BY event_at DESC NULLS LAST, callback_id DESC) = 1
)
SELECT payment_method, count(*) AS payments, count(*) FILTER (state = 'paid') AS paid,
    count(*) FILTER (state = 'cancelled') AS cancelled, count(*) FILTER (state = 'pending') AS pending,
    sum(if(state = 'paid', kopeks, 0))::BIGINT AS paid_kopeks, 100 * paid / payments AS success_percent,
    count(*) FILTER (state = 'paid' AND absent) AS unbooked,
    sum(if(state = 'paid' AND absent, kopeks, 0))::BIGINT AS unbooked_kopeks
FROM latest GROUP BY payment_method
