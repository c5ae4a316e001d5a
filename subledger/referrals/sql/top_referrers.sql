WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), activity AS (
    SELECT referred_by_id AS referrer_id, created_at, 1 AS invited, 0 AS kopeks FROM app_users
    UNION ALL SELECT user_id, created_at, 0, amount_kopeks FROM referral_earnings
), scores AS (
    SELECT horizon, referrer_id, sum(invited)::BIGINT AS invited, sum(kopeks)::BIGINT AS earned_kopeks
    FROM activity, clock, (VALUES ('all', NULL), ('30d', 30), ('7d', 7)) horizons(horizon, span)
    WHERE (span IS NULL OR created_at >= now - to_days(span)) AND referrer_id IN (SELECT id FROM app_users)
    GROUP BY ALL
)
SELECT horizon, ranked_by,
    row_number() OVER (PARTITION BY horizon, ranked_by
        ORDER BY if(ranked_by = 'earnings', [earned_kopeks, invited], [invited, earned_kopeks]) DESC, referrer_id
    )::INTEGER AS place,
    referrer_id, invited, earned_kopeks
FROM scores, (VALUES ('earnings'), ('invitations')) measures(ranked_by)
QUALIFY place <= 10
