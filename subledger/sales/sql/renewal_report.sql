WITH payments AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start, abs(amount_kopeks) AS kopeks,
        min(created_at) OVER (PARTITION BY user_id) < date_trunc('month', created_at) AS renewal
    FROM ledger_entries WHERE is_completed AND entry_type = 'subscription_payment' AND created_at IS NOT NULL
), months AS (
    SELECT month_start, count(*) AS payments, count(*) FILTER (renewal) AS renewals,
        coalesce(sum(kopeks) FILTER (renewal), 0)::BIGINT AS renewal_kopeks
    FROM payments GROUP BY ALL
)
SELECT m.*, round_even(1000 * m.renewals / m.payments, 0) / 10 AS renewal_percent,
    CASE WHEN p.renewals > 0 THEN round_even(1000 * (m.renewals - p.renewals) / p.renewals, 0) / 10
        WHEN m.renewals > 0 THEN 100 ELSE 0 END AS change_percent,
    CASE sign(change_percent) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'stable' END AS trend
FROM months m LEFT JOIN months p ON p.month_start = m.month_start - INTERVAL 1 MONTH
