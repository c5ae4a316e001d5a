WITH RECURSIVE edges(origin, target) AS (
    SELECT id, referred_by_id FROM app_users UNION SELECT referral_id, user_id FROM referral_earnings
), reaches(origin, target) AS (
    FROM edges WHERE target IS NOT NULL
    UNION
    SELECT r.origin, e.target FROM reaches r JOIN edges e ON e.origin = r.target WHERE e.target IS NOT NULL
), members AS (
    SELECT least(there.origin, min(there.target)) AS ring_id, there.origin AS user_id
    FROM reaches there JOIN reaches back ON back.origin = there.target AND back.target = there.origin
    WHERE there.origin != there.target
    GROUP BY there.origin
), withdrawals AS (
    SELECT user_id, try_cast(j->>'amount_kopeks' AS BIGINT) AS amount_kopeks, j->>'status' AS status
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'withdrawals')
), figures AS (
    SELECT m.*,
        (SELECT coalesce(sum(amount_kopeks), 0)::BIGINT FROM referral_earnings e
            WHERE e.user_id = m.user_id) AS earned_kopeks,
        (SELECT coalesce(sum(amount_kopeks), 0)::BIGINT
            FROM referral_earnings e JOIN members payer ON payer.user_id = e.referral_id
            WHERE e.user_id = m.user_id AND payer.ring_id = m.ring_id) AS inside_kopeks,
        (SELECT coalesce(sum(amount_kopeks), 0)::BIGINT FROM withdrawals w
            WHERE w.user_id = m.user_id AND w.status = 'pending') AS pending_kopeks
    FROM members m
)
SELECT *, count(*) OVER ring AS ring_users, (sum(inside_kopeks) OVER ring)::BIGINT AS ring_kopeks
FROM figures
WINDOW ring AS (PARTITION BY ring_id)
