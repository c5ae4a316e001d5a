WITH fixed AS (
    SELECT *,
        if(entry_type = 'deposit' AND payment_method IS NULL
            AND regexp_matches(lower(description), 'реферал|referral|комиссия|бонус за первое пополнение'),
            'referral_reward', entry_type) AS new_type,
        entry_type IN ('subscription_payment', 'gift_payment') AS debit,
        CASE WHEN payment_method IS NOT NULL THEN payment_method WHEN debit THEN 'balance'
            WHEN regexp_matches(description,
                '^(Выигрыш в колесе удачи:|Бонус за регистрацию по кампании|Бонус по промокоду|'
                || 'Восстановленный бонус|Пополнение через Tribute|Пополнение через Telegram Stars)') THEN NULL
            WHEN new_type = 'deposit' AND is_completed THEN 'manual' END AS new_method,
        if(debit AND amount_kopeks > 0, -amount_kopeks, amount_kopeks) AS new_amount,
        if(is_completed, completed_at, NULL) AS new_completed_at
    FROM ledger_entries
), distinguished AS (
    SELECT *, if(id = min(id) OVER (PARTITION BY external_id, new_method), external_id, external_id || '_dup_' || id)
        AS new_id
    FROM fixed
)
SELECT id, new_type AS entry_type, new_amount AS amount_kopeks, new_method AS payment_method, new_id AS external_id,
    new_completed_at AS completed_at,
    (new_type, new_amount, new_method, new_id, new_completed_at)
        IS DISTINCT FROM (d.entry_type, d.amount_kopeks, d.payment_method, d.external_id, d.completed_at) AS changed
FROM distinguished d
