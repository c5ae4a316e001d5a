WITH clock AS (
    SELECT TIMESTAMPTZ '2024-01-23 23:59:59+00' AS week_ago, week_ago - INTERVAL 7 DAY AS two_weeks_ago
), scopes AS (
    SELECT id::VARCHAR AS scope FROM shop_catalog WHERE kind = 'campaign' UNION SELECT 'all'
), signups AS (
    SELECT unnest([campaign_id::VARCHAR, 'all']) AS scope, user_id, created_at
    FROM campaign_registrations WHERE campaign_id::VARCHAR IN (FROM scopes)
), registrants AS (
    SELECT DISTINCT scope, user_id FROM signups
), openings AS (
    SELECT user_id, try_cast(j->>'converted_at' AS TIMESTAMPTZ) AS paid_at, 1 AS precedence,
        coalesce(try_cast(j->>'first_payment_amount_kopeks' AS BIGINT), 0) AS kopeks
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'conversions')
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY paid_at DESC NULLS FIRST, row_id DESC)
    UNION ALL
    SELECT user_id, created_at, 2, abs(amount_kopeks)
    FROM ledger_entries WHERE is_completed AND entry_type = 'subscription_payment'
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY created_at NULLS LAST, id)
), firsts AS (
    FROM openings QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY paid_at NULLS LAST, precedence)
), facts AS (
    SELECT scope, created_at, 1 AS signup FROM signups
    UNION ALL BY NAME
    SELECT scope, kopeks AS first_kopeks FROM registrants JOIN firsts USING (user_id)
    UNION ALL BY NAME
    SELECT scope, created_at, amount_kopeks AS revenue FROM registrants JOIN ledger_entries USING (user_id)
    WHERE is_completed AND entry_type = 'deposit' AND payment_method IN (
        'telegram_stars', 'tribute', 'yookassa', 'cryptobot', 'heleket', 'mulenpay', 'pal24',
        'wata', 'platega', 'cloudpayments', 'freekassa', 'kassa_ai', 'riopay', 'severpay')
), sums AS (
    SELECT scope, count(signup) AS registrations, count(first_kopeks) AS first_payers,
        coalesce(sum(first_kopeks) // count(first_kopeks), 0)::BIGINT AS mean_first_kopeks,
        coalesce(sum(revenue), 0)::BIGINT AS revenue_kopeks,
        count(signup) FILTER (created_at >= week_ago) AS registrations_7d,
        coalesce(sum(revenue) FILTER (created_at >= week_ago), 0)::BIGINT AS revenue_7d,
        count(signup) FILTER (created_at >= two_weeks_ago AND created_at < week_ago) AS signups_before,
        sum(revenue) FILTER (created_at >= two_weeks_ago AND created_at < week_ago) AS revenue_before
    FROM clock, scopes LEFT JOIN facts USING (scope)
    GROUP BY scope
)
SELECT * EXCLUDE (signups_before, revenue_before),
    if(signups_before > 0, round_even(10000 * (registrations_7d - signups_before) / signups_before, 0) / 100,
        if(registrations_7d > 0, 100, 0)) AS registrations_change_percent,
    if(revenue_before > 0, round_even(10000 * (revenue_7d - revenue_before) / revenue_before, 0) / 100,
        if(revenue_7d > 0, 100, 0)) AS revenue_change_percent
FROM sums
