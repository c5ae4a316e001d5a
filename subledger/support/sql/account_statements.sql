SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id DESC)::INTEGER AS place,
    id AS ledger_id, entry_type, amount_kopeks, created_at, count(*) OVER (PARTITION BY user_id) AS total_entries
FROM ledger_entries
QUALIFY place <= 50
