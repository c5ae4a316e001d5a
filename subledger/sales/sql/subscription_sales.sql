WITH sold AS (
    SELECT strftime(s.created_at, '%Y-%m-%d') AS day_label, coalesce(t.id::VARCHAR, 'Unknown') AS bucket,
        if(t.id IS NULL, 'Unknown', t.title) AS tariff_title,
        coalesce(round((epoch_us(s.end_date) - epoch_us(s.start_date)) / 86400e6), 0)::BIGINT AS length_days
    FROM subscriptions s LEFT JOIN shop_catalog t ON t.kind = 'tariff' AND t.id = s.tariff_id
    WHERE NOT s.is_trial AND s.created_at BETWEEN '2020-01-01 00:00:00+00' AND '2024-01-30 23:59:59+00'
)
SELECT 'day_tariff' AS grain, day_label, bucket, tariff_title, count(*) AS sold FROM sold GROUP BY ALL
UNION ALL SELECT 'tariff', 'all', bucket, tariff_title, count(*) FROM sold GROUP BY ALL
UNION ALL SELECT 'length', 'all', length_days::VARCHAR, NULL, count(*) FROM sold GROUP BY length_days
