WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' - INTERVAL 90 DAY AS cutoff), present AS (
    FROM app_users WHERE status IS DISTINCT FROM 'deleted' AND username != ''
), merges AS (
    SELECT p.id, min(k.id) AS keeper_id
    FROM present p JOIN present k ON lower(k.username) = lower(p.username) AND k.telegram_id IS NOT NULL
    WHERE p.auth_type = 'telegram' AND p.telegram_id IS NULL
    GROUP BY p.id
), owners AS (
    SELECT id AS user_id, coalesce(keeper_id, id) AS owner_id, owner_id IN (SELECT keeper_id FROM merges) AS in_group
    FROM app_users LEFT JOIN merges USING (id)
), erased AS (
    SELECT id FROM clock, app_users u
    WHERE status = 'active' AND last_activity < cutoff AND id NOT IN (SELECT id FROM merges) AND NOT EXISTS (
        FROM subscriptions JOIN owners USING (user_id) WHERE owner_id = u.id AND end_date >= cutoff
    )
), survivors AS (
    FROM owners WHERE owner_id NOT IN (FROM erased)
), counted(table_name, user_id, was, remains) AS (
    SELECT 'subscriptions', user_id, 1, 0 FROM subscriptions
    UNION ALL SELECT 'ledger_entries', user_id, 1, 0 FROM ledger_entries
    UNION ALL SELECT 'referral_earnings', user_id, 1, 0 FROM referral_earnings
    UNION ALL SELECT 'campaign_registrations', user_id, 1, 0 FROM campaign_registrations
    UNION ALL SELECT 'payment_callbacks', user_id, 1, 0 FROM payment_callbacks
    UNION ALL SELECT 'backup_rows', user_id, 1, 0 FROM backup_rows
    UNION ALL SELECT 'promo_activations', user_id, 1, 0 FROM promo_activations
    UNION ALL SELECT 'subscriptions', owner_id, 0, 1 FROM subscriptions JOIN survivors USING (user_id)
    UNION ALL SELECT 'ledger_entries', owner_id, 0, 1 FROM ledger_entries JOIN survivors USING (user_id)
    UNION ALL SELECT 'payment_callbacks', owner_id, 0, 1 FROM payment_callbacks JOIN survivors USING (user_id)
    UNION ALL
    SELECT 'referral_earnings', inviter.owner_id, 0, 1
    FROM referral_earnings JOIN survivors inviter USING (user_id) JOIN survivors invited ON invited.user_id = referral_id
    WHERE NOT (inviter.in_group AND inviter.owner_id = invited.owner_id)
    UNION ALL
    SELECT 'campaign_registrations', owner_id, 0, 1 FROM campaign_registrations JOIN survivors USING (user_id)
    QUALIFY NOT in_group OR row_number() OVER (PARTITION BY owner_id, campaign_id) = 1
    UNION ALL
    SELECT 'promo_activations', owner_id, 0, 1 FROM promo_activations JOIN survivors USING (user_id)
    QUALIFY code_id IS NULL OR rank() OVER (PARTITION BY owner_id, code_id ORDER BY user_id != owner_id, user_id) = 1
    UNION ALL
    SELECT 'backup_rows', if(table_name = 'users', user_id, owner_id) AS holder_id, 0, 1
    FROM (
        SELECT *, try_cast(try_cast(row_json AS JSON)->>(CASE table_name
            WHEN 'group_members' THEN 'promo_group_id' WHEN 'poll_responses' THEN 'poll_id'
            WHEN 'round_attempts' THEN 'round_id' END) AS BIGINT) AS subject
        FROM backup_rows LEFT JOIN owners USING (user_id)
        WHERE table_name != 'user_roles' OR user_id = owner_id
        QUALIFY subject IS NULL
            OR rank() OVER (PARTITION BY owner_id, table_name, subject ORDER BY user_id != owner_id, user_id) = 1
    ) r
    WHERE holder_id NOT IN (FROM erased) AND (
        owner_id IS NULL OR table_name IN ('guest_purchases', 'discount_offers')
        OR NOT EXISTS (FROM subscriptions s ANTI JOIN survivors USING (user_id) WHERE s.id = r.subscription_id)
    )
)
SELECT table_name, user_id,
    CASE WHEN user_id IN (SELECT id FROM merges) THEN 'merged' WHEN user_id NOT IN (SELECT id FROM app_users)
        THEN 'missing' WHEN user_id IN (FROM erased) THEN 'erased' ELSE 'kept' END AS fate,
    sum(was)::BIGINT AS rows_before, sum(remains)::BIGINT AS rows_after
FROM counted WHERE user_id IS NOT NULL
GROUP BY table_name, user_id
