WITH totals AS (
    SELECT user_id, count(*) FILTER (entry_type = 'deposit') AS payment_events,
        count(*) FILTER (entry_type != 'deposit') AS other_events, sum(abs(amount_kopeks))::BIGINT AS event_kopeks,
        sum(if(is_completed AND entry_type = 'subscription_payment', abs(amount_kopeks), 0))::BIGINT AS spend_kopeks
    FROM ledger_entries GROUP BY user_id
)
SELECT *,
    (SELECT id FROM shop_catalog
        WHERE kind = 'promo_group' AND promo_group.spend_threshold_kopeks BETWEEN 1 AND spend_kopeks
        ORDER BY promo_group.spend_threshold_kopeks DESC, id DESC LIMIT 1) AS promo_group_id
FROM totals
