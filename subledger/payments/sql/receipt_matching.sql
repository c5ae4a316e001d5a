WITH receipts AS (
    SELECT line_no, j->>'receiptUuid' AS uuid, try_cast(j->>'totalAmount' AS DECIMAL(24, 8)) * 100 AS kopeks,
        try_cast(j->>'operationTime' AS TIMESTAMPTZ) AS issued_at
    FROM (SELECT line_no, try_cast(line_text AS JSON) AS j FROM text_lines WHERE file_kind = 'receipts')
    WHERE uuid != '' AND kopeks IS NOT NULL
)
SELECT l.id AS ledger_id, arg_min(r.uuid, r.line_no) AS receipt_uuid, arg_min(r.issued_at, r.line_no) AS receipt_at
FROM ledger_entries l
LEFT JOIN receipts r ON r.issued_at BETWEEN l.created_at - INTERVAL 10 MINUTE AND l.created_at + INTERVAL 10 MINUTE
    AND r.kopeks BETWEEN l.amount_kopeks - 1 AND l.amount_kopeks + 1
WHERE is_completed AND entry_type = 'deposit' AND payment_method = 'yookassa' AND l.receipt_uuid IS NULL
GROUP BY l.id
