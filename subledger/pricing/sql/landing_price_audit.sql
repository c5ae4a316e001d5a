WITH guest_purchases AS (
    SELECT row_id, user_id, subscription_id,
        try_cast(j->>'landing_id' AS BIGINT) AS landing_id,
        try_cast(j->>'tariff_id' AS BIGINT) AS tariff_id,
        try_cast(j->>'period_days' AS INTEGER) AS period_days,
        try_cast(j->>'amount_kopeks' AS BIGINT) AS amount_kopeks,
        try_cast(j->>'created_at' AS TIMESTAMPTZ) AS created_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'guest_purchases')
), tariffs AS (
    SELECT id AS tariff_id, is_active, tariff, tariff.is_daily IS TRUE AS is_daily,
        coalesce(try_cast(tariff.period_prices AS JSON), '{}') AS prices, json_keys(prices)::INTEGER[] AS periods
    FROM shop_catalog WHERE kind = 'tariff'
), checked AS (
    SELECT row_id, amount_kopeks, (prices->>period_days::VARCHAR)::BIGINT AS price,
        CASE WHEN l.id IS NULL THEN 'unknown_landing'
            WHEN list_contains(l.landing.allowed_tariffs, p.tariff_id) IS NOT TRUE THEN 'tariff_not_offered'
            WHEN t.is_active IS NOT TRUE THEN 'tariff_inactive'
                WHEN price IS NULL THEN 'period_not_offered' END AS refusal,
        coalesce((try_cast(l.landing.discount_overrides AS JSON)->>p.tariff_id::VARCHAR)::INTEGER,
            l.landing.discount_percent)
            AS sale,
        CASE WHEN refusal IS NOT NULL THEN NULL
            WHEN l.landing.discount_percent != 0 AND created_at >= l.landing.sale_from
                AND created_at < l.landing.sale_until
                THEN greatest(1, price - floor(price * least(greatest(sale, 0), 100) / 100)::BIGINT)
            ELSE price END AS expected_kopeks
    FROM guest_purchases p
    LEFT JOIN shop_catalog l ON l.kind = 'landing' AND l.id = p.landing_id
        LEFT JOIN tariffs t ON t.tariff_id = p.tariff_id
)
SELECT row_id AS purchase_id, coalesce(refusal, if(amount_kopeks = expected_kopeks, 'ok', 'price_differs')) AS verdict,
    expected_kopeks
FROM checked
