WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' - INTERVAL 90 DAY AS cutoff), erased AS (
    SELECT id FROM clock, app_users u
    WHERE status = 'active' AND last_activity < cutoff
        AND NOT EXISTS (FROM subscriptions WHERE user_id = u.id AND end_date >= cutoff)
)
SELECT table_name, row_id AS record_id, coalesce(named.id, s.user_id) AS erased_user_id,
    if(table_name = 'guest_purchases' OR table_name = 'discount_offers' AND named.id IS NULL, 'unlinked', 'deleted')
        AS action
FROM backup_rows r
LEFT JOIN erased named ON named.id = r.user_id
LEFT JOIN (FROM subscriptions WHERE user_id IN (FROM erased)) s ON s.id = r.subscription_id
WHERE erased_user_id IS NOT NULL
UNION ALL
SELECT kind, id, partner_user_id, 'unlinked'
FROM shop_catalog WHERE kind = 'campaign' AND partner_user_id IN (FROM erased)
