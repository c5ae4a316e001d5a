WITH links(table_name, column_name, missing_user_id, action) AS (
    SELECT 'app_users', 'referred_by_id', referred_by_id, 'set_null' FROM app_users
    UNION ALL SELECT 'subscriptions', 'user_id', user_id, 'drop_row' FROM subscriptions
    UNION ALL SELECT 'ledger_entries', 'user_id', user_id, 'drop_row' FROM ledger_entries
    UNION ALL SELECT 'referral_earnings', 'user_id', user_id, 'drop_row' FROM referral_earnings
    UNION ALL SELECT 'referral_earnings', 'referral_id', referral_id, 'drop_row' FROM referral_earnings
    UNION ALL SELECT 'campaign_registrations', 'user_id', user_id, 'drop_row' FROM campaign_registrations
    UNION ALL SELECT 'payment_callbacks', 'user_id', user_id, 'drop_row' FROM payment_callbacks
)
SELECT *, count(*) AS row_count FROM links
WHERE missing_user_id IS NOT NULL AND missing_user_id NOT IN (SELECT id FROM app_users)
GROUP BY ALL
