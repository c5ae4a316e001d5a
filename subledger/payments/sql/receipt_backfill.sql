WITH receipts AS (
    SELECT line_no, j->>'receiptUuid' AS uuid, try_cast(j->>'totalAmount' AS DECIMAL(24, 8)) * 100 AS kopeks,
        try_cast(j->>'operationTime' AS TIMESTAMPTZ) AS issued_at
    FROM (SELECT line_no, try_cast(line_text AS JSON) AS j FROM text_lines WHERE file_kind = 'receipts')
    WHERE uuid != '' AND kopeks IS NOT NULL
), free AS (
    SELECT uuid, kopeks, row_number() OVER (PARTITION BY kopeks ORDER BY line_no) AS turn
    FROM (FROM receipts QUALIFY line_no = min(line_no) OVER (PARTITION BY uuid))
    WHERE NOT EXISTS (FROM ledger_entries WHERE receipt_uuid = uuid)
), deposits AS (
    SELECT id, amount_kopeks,
        row_number() OVER (PARTITION BY amount_kopeks ORDER BY created_at DESC NULLS LAST, id DESC) AS turn
    FROM ledger_entries
    WHERE is_completed AND entry_type = 'deposit' AND payment_method = 'yookassa' AND receipt_uuid IS NULL
)
SELECT id AS ledger_id, amount_kopeks, uuid AS receipt_uuid
FROM deposits LEFT JOIN free ON kopeks = amount_kopeks AND free.turn = deposits.turn
