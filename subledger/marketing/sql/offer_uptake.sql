WITH discount_offers AS (
    SELECT row_id, user_id, subscription_id,
        j->>'notification_type' AS notification_type,
        try_cast(j->>'claimed_at' AS TIMESTAMPTZ) AS claimed_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'discount_offers')
)
SELECT user_id, notification_type, count(*) AS sent, count(claimed_at) AS claimed,
    count(*) FILTER (claimed_at IS NULL) AS unclaimed, max(claimed_at) AS last_claimed_at
FROM discount_offers WHERE user_id IS NOT NULL AND notification_type IS NOT NULL
GROUP BY ALL
