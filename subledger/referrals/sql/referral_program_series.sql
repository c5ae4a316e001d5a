SELECT series_date,
    (SELECT count(*) FROM app_users
        WHERE referred_by_id IS NOT NULL AND created_at::DATE = series_date
            AND created_at >= '2023-12-31 23:59:59+00') AS invited,
    (SELECT coalesce(sum(amount_kopeks), 0)::BIGINT FROM referral_earnings
        WHERE created_at::DATE = series_date AND created_at >= '2023-12-31 23:59:59+00') AS earned_kopeks
FROM (SELECT DATE '2023-12-31' + unnest(range(30))::INTEGER AS series_date)
