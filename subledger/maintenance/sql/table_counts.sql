SELECT origin, table_name, count(*) AS row_count
FROM (
    SELECT 'backup' AS origin, table_name FROM backup_rows
    UNION ALL SELECT 'legacy', source_table FROM legacy_rows
    UNION ALL SELECT 'shop', 'app_users' FROM app_users
    UNION ALL SELECT 'shop', 'subscriptions' FROM subscriptions
    UNION ALL SELECT 'shop', 'ledger_entries' FROM ledger_entries
    UNION ALL SELECT 'shop', 'referral_earnings' FROM referral_earnings
    UNION ALL SELECT 'shop', 'campaign_registrations' FROM campaign_registrations
    UNION ALL SELECT 'shop', 'shop_catalog' FROM shop_catalog
)
GROUP BY ALL
