WITH guest_purchases AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'landing_id' AS BIGINT) AS landing_id,
        try_cast(j->>'tariff_id' AS BIGINT) AS tariff_id,
        try_cast(j->>'amount_kopeks' AS BIGINT) AS amount_kopeks,
        j->>'status' AS status,
        try_cast(j->>'is_gift' AS BOOLEAN) AS is_gift,
        try_cast(j->>'created_at' AS TIMESTAMPTZ) AS created_at,
        try_cast(j->>'paid_at' AS TIMESTAMPTZ) AS paid_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'guest_purchases')
), landings AS (
    SELECT id AS landing_id FROM shop_catalog WHERE kind = 'landing'
), purchases AS (
    SELECT *, status IN ('paid', 'delivered', 'pending_activation') AS success
    FROM landings LEFT JOIN guest_purchases USING (landing_id)
), cells AS (
    SELECT 'total' AS grain, 'all' AS bucket, row_id IS NOT NULL AS made, success AS sold, * FROM purchases
    UNION ALL
    SELECT 'tariff', coalesce(tariff_id::VARCHAR, '(none)'), true, success, * FROM purchases WHERE row_id IS NOT NULL
    UNION ALL
    SELECT 'day', d::VARCHAR, created_at::DATE = d AND created_at >= '2023-12-31 23:59:59+00',
        success AND paid_at::DATE = d AND paid_at >= '2023-12-31 23:59:59+00', purchases.*
    FROM purchases, (SELECT DATE '2023-12-31' + unnest(range(31))::INTEGER AS d)
)
SELECT landing_id, grain, bucket, count(*) FILTER (made) AS created, count(*) FILTER (sold) AS successful,
    count(*) FILTER (sold AND is_gift) AS gifts,
        coalesce(sum(amount_kopeks) FILTER (sold), 0)::BIGINT AS revenue_kopeks,
    if(successful = 0, 0, floor(revenue_kopeks / successful))::BIGINT AS mean_kopeks
FROM cells GROUP BY landing_id, grain, bucket
