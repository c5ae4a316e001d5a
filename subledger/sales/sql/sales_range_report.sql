WITH ranges(range_name, first_at, last_at) AS (
    VALUES ('7d', TIMESTAMPTZ '2024-01-23', TIMESTAMPTZ '2024-01-30 23:59:59'),
        ('30d', '2023-12-31', '2024-01-30 23:59:59'), ('90d', '2023-11-01', '2024-01-30 23:59:59'),
        ('all', '2020-01-01', '2024-01-30 23:59:59'), ('custom', '2023-10-01', '2023-12-31 23:59:59')
), paid AS (
    SELECT id, user_id, created_at, abs(amount_kopeks) AS kopeks
    FROM ledger_entries WHERE is_completed AND entry_type = 'subscription_payment'
), facts AS (
    SELECT range_name, created_at, 0 AS sold, kopeks, EXISTS (
        FROM paid other WHERE other.user_id = p.user_id AND other.id != p.id
            AND if(range_name = 'all', other.created_at BETWEEN first_at AND last_at, other.created_at < first_at)
    ) AS renews
    FROM ranges JOIN paid p ON created_at BETWEEN first_at AND last_at
    UNION ALL
    SELECT range_name, created_at, 1, NULL, false
    FROM ranges JOIN subscriptions ON NOT is_trial AND created_at BETWEEN first_at AND last_at
), labelled AS (
    SELECT unnest(['total', strftime(created_at, '%Y-%m-%d')]) AS day_label, range_name, sold, kopeks, renews FROM facts
    UNION ALL
    SELECT 'total', range_name, 0, NULL, false FROM ranges
), previous AS (
    SELECT range_name, 'total' AS day_label, (
        SELECT count(*) FROM paid WHERE created_at BETWEEN first_at - (last_at - first_at) AND first_at
            AND user_id IN (SELECT user_id FROM paid WHERE created_at < first_at - (last_at - first_at))
    ) AS previous_renewals
    FROM ranges WHERE range_name != 'all'
)
SELECT range_name, day_label, sum(sold)::BIGINT AS sold, count(kopeks) AS payments,
    coalesce(sum(kopeks), 0)::BIGINT AS spend_kopeks,
    coalesce(sum(kopeks) // nullif(sum(sold), 0), 0)::BIGINT AS average_order_kopeks,
    count(*) FILTER (renews) AS renewals,
    coalesce(sum(kopeks) FILTER (renews), 0)::BIGINT AS renewal_kopeks,
    previous_renewals
FROM labelled LEFT JOIN previous USING (range_name, day_label)
GROUP BY range_name, day_label, previous_renewals
