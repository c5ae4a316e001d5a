WITH traffic_packs AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'traffic_gb' AS INTEGER) AS traffic_gb,
        try_cast(j->>'created_at' AS TIMESTAMPTZ) AS created_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'traffic_packs')
)
SELECT created_at::DATE AS sale_date, addon, count(*) AS purchases, sum(abs(amount_kopeks))::BIGINT AS amount_kopeks,
    NULL::BIGINT AS traffic_gb
FROM ledger_entries
JOIN (VALUES ('traffic', 'трафик'), ('devices', 'устройств')) words(addon, word) ON contains(lower(description), word)
WHERE is_completed AND entry_type = 'subscription_payment' AND created_at IS NOT NULL
GROUP BY 1, 2
UNION ALL
SELECT created_at::DATE, 'pack_' || traffic_gb, count(*), NULL, sum(traffic_gb)::BIGINT
FROM traffic_packs WHERE created_at IS NOT NULL AND traffic_gb IS NOT NULL
GROUP BY 1, 2
