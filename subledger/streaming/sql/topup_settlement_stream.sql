WITH RECURSIVE topups AS (
    SELECT DISTINCT callback_id, payment_method, external_id, user_id, amount_kopeks, event_at,
        CASE WHEN NOT EXISTS (FROM app_users WHERE id = c.user_id) THEN 'unknown_user'
            WHEN coalesce(amount_kopeks, 0) <= 0 THEN 'bad_amount' END AS refusal
    FROM payment_callbacks c
    WHERE (is_paid OR lower(status) IN ('completed', 'confirmed', 'paid', 'paid_over', 'succeeded', 'success'))
        AND external_id != '' AND (try_cast(metadata_json AS JSON)->>'type') IS DISTINCT FROM 'guest_purchase'
), unbooked AS (
    SELECT callback_id, event_at, payment_method = 'tribute' AS may_recur,
        min(callback_id) OVER alike AS claim, row_number() OVER alike AS turn
    FROM topups t
    WHERE refusal IS NULL AND NOT EXISTS (
        FROM ledger_entries l
        WHERE l.payment_method = t.payment_method AND l.external_id = t.external_id AND (
            t.payment_method != 'tribute'
            OR is_completed AND l.user_id = t.user_id AND l.amount_kopeks = t.amount_kopeks
                AND (created_at < event_at - INTERVAL 24 HOUR) IS NOT TRUE
        )
    )
    WINDOW alike AS (
        PARTITION BY payment_method, external_id, if(payment_method = 'tribute', [user_id, amount_kopeks], [])
        ORDER BY callback_id
    )
), turns(claim, turn, credit_id, credited_at) AS (
    SELECT claim, turn, callback_id, event_at FROM unbooked WHERE turn = 1
    UNION ALL
    SELECT u.claim, u.turn, if(credited_at < event_at - INTERVAL 24 HOUR, callback_id, credit_id),
        if(credited_at < event_at - INTERVAL 24 HOUR, event_at, credited_at)
    FROM turns t JOIN unbooked u ON u.claim = t.claim AND u.turn = t.turn + 1 AND may_recur
), judged AS (
    SELECT *, coalesce(refusal, if(callback_id IN (SELECT credit_id FROM turns), 'credited', 'repeat')) AS outcome
    FROM topups
), rewards AS (
    SELECT callback_id,
        amount_kopeks * if(i.referral_commission_percent BETWEEN 0 AND 100, i.referral_commission_percent, 25) // 100
            AS commission,
        if(NOT u.has_made_first_topup
            AND callback_id = min(callback_id) FILTER (amount_kopeks >= 10000) OVER (PARTITION BY user_id), 10000, 0)
            AS bonus
    FROM judged JOIN app_users u ON u.id = user_id JOIN app_users i ON i.id = u.referred_by_id
    WHERE outcome = 'credited'
)
SELECT callback_id, user_id, amount_kopeks, outcome, coalesce(commission + bonus, 0) AS referrer_kopeks,
    coalesce(bonus, 0)::BIGINT AS bonus_kopeks
FROM judged LEFT JOIN rewards USING (callback_id)
