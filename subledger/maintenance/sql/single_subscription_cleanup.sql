SELECT id AS subscription_id, user_id,
    first_value(id) OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id DESC) AS kept_id
FROM subscriptions
QUALIFY id != kept_id
