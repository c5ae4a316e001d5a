SELECT payment_method, external_id, callback_id, user_id, amount_kopeks,
    CASE WHEN EXISTS (FROM ledger_entries l WHERE l.payment_method = c.payment_method AND l.external_id = c.external_id)
            THEN 'already_booked'
        WHEN NOT EXISTS (FROM app_users WHERE id = c.user_id) THEN 'unknown_user'
        WHEN coalesce(amount_kopeks, 0) <= 0 THEN 'bad_amount' ELSE 'credited' END AS outcome
FROM payment_callbacks c
WHERE (is_paid OR lower(status) IN ('completed', 'confirmed', 'paid', 'paid_over', 'succeeded', 'success'))
    AND external_id != '' AND (try_cast(metadata_json AS JSON)->>'type') IS DISTINCT FROM 'guest_purchase'
QUALIFY row_number() OVER (PARTITION BY payment_method, external_id ORDER BY callback_id) = 1
