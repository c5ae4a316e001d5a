WITH RECURSIVE proposed AS (
    SELECT DISTINCT u.id AS user_id, e.user_id AS referrer_id, u.referred_by_id AS current_referrer_id
    FROM referral_earnings e JOIN app_users u ON u.id = e.referral_id
    WHERE e.user_id IS DISTINCT FROM u.referred_by_id
), links AS (
    SELECT user_id, referrer_id FROM proposed UNION SELECT id, referred_by_id FROM app_users
), walks(origin, reached) AS (
    SELECT referrer_id, referrer_id FROM proposed
    UNION
    SELECT origin, referrer_id FROM walks JOIN links ON user_id = reached
)
SELECT *, EXISTS (FROM walks WHERE origin = referrer_id AND reached = user_id) AS closes_loop FROM proposed
