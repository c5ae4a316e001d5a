WITH poll_responses AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'poll_id' AS BIGINT) AS poll_id,
        try_cast(j->>'completed_at' AS TIMESTAMPTZ) AS completed_at,
        try_cast(j->>'reward_given' AS BOOLEAN) AS reward_given
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'poll_responses')
), judged AS (
    SELECT 'campaign' AS source, r.id AS source_id, r.user_id, c.campaign.bonus_kopeks AS kopeks,
        c.campaign.bonus_days AS span,
        CASE WHEN u.id IS NULL THEN 'unknown_user' WHEN c.is_active IS NOT TRUE THEN 'inactive'
            WHEN c.partner_user_id = u.id THEN 'own_campaign'
            WHEN c.campaign.bonus_type = 'balance' AND kopeks > 0 THEN 'credited'
            WHEN c.campaign.bonus_type IN ('subscription', 'tariff') AND span > 0
                THEN if(u.id IN (SELECT user_id FROM subscriptions), 'has_subscription', 'granted')
            ELSE 'no_bonus' END AS outcome
    FROM campaign_registrations r
    LEFT JOIN app_users u ON u.id = r.user_id LEFT JOIN shop_catalog c ON c.kind = 'campaign' AND c.id = r.campaign_id
    UNION ALL
    SELECT 'poll', row_id, r.user_id, c.poll.reward_kopeks, 0,
        CASE WHEN u.id IS NULL THEN 'unknown_user' WHEN (c.poll.reward_kopeks > 0) IS NOT TRUE THEN 'no_bonus'
            WHEN reward_given THEN 'already_paid' ELSE 'credited' END
    FROM poll_responses r
    LEFT JOIN app_users u ON u.id = r.user_id LEFT JOIN shop_catalog c ON c.kind = 'poll' AND c.id = r.poll_id
    WHERE completed_at IS NOT NULL
)
SELECT source, source_id, user_id, outcome, if(outcome = 'credited', kopeks, 0) AS amount_kopeks,
    if(outcome = 'granted', span, 0) AS bonus_days
FROM judged
