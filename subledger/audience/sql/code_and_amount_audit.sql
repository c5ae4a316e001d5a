SELECT 'bad_code' AS problem, id AS record_id, code AS value
FROM promo_code_terms
WHERE NOT (regexp_full_match(code, '[\p{L}\p{N}_-]{3,20}') AND regexp_matches(code, '[\p{L}\p{N}]'))
UNION
SELECT 'bad_amount', callback_id, paid_amount
FROM payment_callbacks
WHERE paid_amount IS NOT NULL
    AND (try_cast(replace(paid_amount, ',', '.') AS DOUBLE) BETWEEN 0 AND 1000000) IS NOT TRUE
