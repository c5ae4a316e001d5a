WITH spend AS (
    SELECT user_id, count(*) AS purchases, sum(abs(amount_kopeks)) AS kopeks
    FROM ledger_entries WHERE is_completed AND entry_type = 'subscription_payment' GROUP BY user_id
), members AS (
    SELECT campaign_id, user_id, kopeks, (SELECT count(*) FROM app_users WHERE referred_by_id = user_id) AS invited
    FROM (SELECT DISTINCT campaign_id, user_id FROM campaign_registrations) LEFT JOIN spend USING (user_id)
)
SELECT c.id AS campaign_id, count(user_id) AS direct_users, coalesce(sum(invited), 0)::BIGINT AS invited_users,
    count(*) FILTER (kopeks > 0) AS payers, coalesce(sum(kopeks), 0)::BIGINT AS spend_kopeks,
    if(payers = 0, 0, round_even(10000 * payers / direct_users, 0) / 100) AS payer_percent,
    if(payers = 0, 0, spend_kopeks // payers) AS mean_spend_kopeks,
    coalesce(list(user_id ORDER BY invited DESC, user_id) FILTER (invited > 0), [])[:5] AS top_inviter_ids
FROM shop_catalog c LEFT JOIN members m ON m.campaign_id = c.id
WHERE kind = 'campaign' GROUP BY c.id
