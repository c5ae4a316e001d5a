WITH old_payments AS (
    SELECT source_pk,
        j->>'client_id' AS client_id,
        j->>'order_id' AS order_id,
        try_cast(j->>'amount' AS DOUBLE) AS amount,
        j->>'status' AS status,
        j->>'provider' AS provider,
        j->>'external_id' AS external_id,
        j->>'tariff_id' AS tariff_id,
        try_cast(j->>'created_at' AS TIMESTAMPTZ) AS created_at,
        try_cast(j->>'paid_at' AS TIMESTAMPTZ) AS paid_at
    FROM (SELECT *, try_cast(row_data AS JSON) AS j FROM legacy_rows WHERE source_table = 'payments')
), payments AS (
    SELECT coalesce(nullif(lower(provider), ''), 'legacy') AS payment_method,
        coalesce(nullif(external_id, ''), nullif(order_id, ''), source_pk) AS external_id, client_id,
        (lower(status) IN ('paid', 'success', 'succeeded', 'completed', 'done')) IS TRUE AS done,
        if(done AND tariff_id != '', 'subscription_payment', 'deposit') AS own_type,
        greatest(0, round_even(amount * 100, 0))::BIGINT AS kopeks,
        row_number() OVER (ORDER BY coalesce(created_at, paid_at) NULLS LAST, source_pk) AS turn
    FROM old_payments WHERE client_id IN (SELECT source_pk FROM legacy_rows WHERE source_table = 'clients')
), booked AS (
    SELECT payment_method, external_id, id, entry_type AS booked_type FROM ledger_entries
    QUALIFY id = min(id) OVER (PARTITION BY payment_method, external_id)
)
SELECT payment_method, external_id, if(id IS NULL, 'insert', 'update') AS action, id AS ledger_id,
    coalesce(booked_type, arg_min(own_type, turn)) AS entry_type, arg_max(client_id, turn) AS client_id,
    arg_max(done, turn) AS is_completed, arg_max(kopeks, turn) AS amount_kopeks, count(*) AS source_rows
FROM payments LEFT JOIN booked USING (payment_method, external_id)
GROUP BY payment_method, external_id, id, booked_type
