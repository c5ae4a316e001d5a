WITH gateways AS (
    SELECT unnest(['telegram_stars', 'tribute', 'yookassa', 'cryptobot', 'heleket', 'mulenpay', 'pal24', 'wata',
        'platega', 'cloudpayments', 'freekassa', 'kassa_ai', 'riopay', 'severpay'])
), members AS (
    SELECT DISTINCT campaign_id, user_id FROM campaign_registrations
), reached AS (
    FROM members UNION SELECT campaign_id, id FROM members JOIN app_users ON referred_by_id = user_id
), buyers AS (
    SELECT user_id FROM ledger_entries WHERE is_completed AND entry_type = 'subscription_payment'
    UNION SELECT user_id FROM backup_rows WHERE table_name = 'conversions'
), funnels AS (
    SELECT c.id AS campaign_id,
        (SELECT count(*) FROM campaign_registrations r WHERE r.campaign_id = c.id) AS registrations,
        (SELECT coalesce(sum(balance_bonus_kopeks), 0)::BIGINT FROM campaign_registrations r WHERE r.campaign_id = c.id)
            AS bonus_kopeks,
        (SELECT count(DISTINCT user_id) FROM members m JOIN subscriptions USING (user_id)
            WHERE m.campaign_id = c.id AND is_trial) AS trial_users,
        greatest(
            (SELECT count(*) FROM members m JOIN buyers USING (user_id) WHERE m.campaign_id = c.id),
            (SELECT count(*) FROM members m JOIN app_users u ON u.id = user_id
                WHERE m.campaign_id = c.id AND has_had_paid_subscription)) AS payers,
        (SELECT count(*) FROM reached r WHERE r.campaign_id = c.id) AS network_users,
        (SELECT coalesce(sum(amount_kopeks), 0)::BIGINT FROM members m JOIN ledger_entries USING (user_id)
            WHERE m.campaign_id = c.id AND is_completed AND entry_type = 'deposit'
                AND payment_method IN (FROM gateways))
            AS revenue_kopeks
    FROM shop_catalog c WHERE kind = 'campaign'
)
SELECT campaign_id, row_number() OVER (ORDER BY revenue_kopeks DESC, campaign_id)::INTEGER AS place,
    * EXCLUDE (campaign_id),
    if(registrations = 0, 0, round_even(1000 * payers / registrations, 0) / 10) AS conversion_percent,
    if(registrations = 0, 0, revenue_kopeks // registrations) AS arpu_kopeks
FROM funnels
