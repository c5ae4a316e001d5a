WITH ad_client_ids AS (
    SELECT row_id, user_id, subscription_id,
        j->>'client_id' AS client_id
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'ad_client_ids')
), tracked AS (
    SELECT user_id, client_id FROM ad_client_ids WHERE user_id IN (SELECT id FROM app_users)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY user_id)
), happenings AS (
    SELECT 'registration' AS event_name, id, id AS user_id, created_at, NULL::BIGINT AS kopeks FROM app_users
    UNION ALL
    SELECT 'trial-add', id, user_id, created_at, NULL FROM subscriptions WHERE is_trial
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at NULLS LAST, id) = 1
    UNION ALL
    SELECT 'purchase', id, user_id, created_at, abs(amount_kopeks)
    FROM ledger_entries WHERE is_completed AND entry_type = 'subscription_payment'
)
SELECT event_name, id AS source_id, user_id, client_id, created_at AS occurred_at, kopeks AS amount_kopeks
FROM happenings JOIN tracked USING (user_id)
WHERE client_id != '' AND NOT starts_with(client_id, '_')
