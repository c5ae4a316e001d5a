WITH spend AS (
    SELECT user_id, count(*) AS purchases, sum(abs(amount_kopeks)) AS kopeks
    FROM ledger_entries WHERE is_completed AND entry_type = 'subscription_payment' GROUP BY user_id
), group_members AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'promo_group_id' AS BIGINT) AS promo_group_id,
        j->>'assigned_by' AS assigned_by
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'group_members')
), known AS (
    SELECT id, coalesce(promo_group.priority, 0) AS priority, promo_group.spend_threshold_kopeks AS threshold
    FROM shop_catalog WHERE kind = 'promo_group'
), people AS (
    SELECT u.id AS user_id, u.promo_group_id AS own, coalesce(kopeks, 0)::BIGINT AS spend_kopeks,
        (SELECT id FROM known WHERE threshold BETWEEN 1 AND kopeks ORDER BY threshold DESC, id DESC LIMIT 1) AS tier
    FROM app_users u LEFT JOIN spend ON spend.user_id = u.id
), memberships AS (
    SELECT user_id, promo_group_id AS id,
        (tier != promo_group_id AND assigned_by IN ('auto', 'promocode')) IS TRUE AS lost
    FROM group_members JOIN people USING (user_id)
    UNION ALL SELECT user_id, tier, false FROM people
)
SELECT user_id, spend_kopeks, tier AS tier_group_id, count(*) FILTER (lost) AS memberships_removed,
    coalesce(first(id ORDER BY priority DESC, id DESC) FILTER (NOT lost), own) AS primary_group_id
FROM people LEFT JOIN (memberships JOIN known USING (id)) USING (user_id)
GROUP BY user_id, spend_kopeks, tier, own
