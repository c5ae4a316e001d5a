WITH clock AS (SELECT TIMESTAMPTZ '2024-01-30 23:59:59+00' AS now), old_subscriptions AS (
    SELECT source_pk,
        j->>'owner_id' AS owner_id,
        j->>'panel_uuid' AS panel_uuid,
        j->>'tariff_id' AS tariff_id,
        try_cast(j->>'created_at' AS TIMESTAMPTZ) AS created_at,
        try_cast(j->>'updated_at' AS TIMESTAMPTZ) AS updated_at
    FROM (SELECT *, try_cast(row_data AS JSON) AS j FROM legacy_rows WHERE source_table = 'subscriptions')
), old_tariffs AS (
    SELECT source_pk,
        try_cast(j->>'duration_days' AS INTEGER) AS duration_days,
        try_cast(j->>'traffic_limit_bytes' AS BIGINT) AS traffic_limit_bytes,
        try_cast(j->>'device_limit' AS INTEGER) AS device_limit
    FROM (SELECT *, try_cast(row_data AS JSON) AS j FROM legacy_rows WHERE source_table = 'tariffs')
), acted AS (
    SELECT *, coalesce(created_at, updated_at, now) AS starts_at,
        CASE WHEN (owner_id IN (SELECT source_pk FROM legacy_rows WHERE source_table = 'clients')) IS NOT TRUE
            THEN 'skipped'
            WHEN panel_uuid != '' AND panel_uuid IN (SELECT panel_uuid FROM subscriptions) THEN 'linked' END AS early
    FROM old_subscriptions, clock
), inserted AS (
    FROM acted WHERE early IS NULL
    QUALIFY coalesce(panel_uuid, '') = ''
        OR row_number() OVER (PARTITION BY panel_uuid ORDER BY starts_at, source_pk) = 1
), termed AS (
    SELECT s.source_pk, now, starts_at + to_days(greatest(1, coalesce(duration_days, 30))) AS ends_at,
        ceil(greatest(traffic_limit_bytes, 0) / 2 ** 30)::INTEGER AS traffic_limit_gb,
            greatest(device_limit, 1) AS device_limit,
        CASE WHEN coalesce(panel_uuid, '') = '' THEN 'pending'
            WHEN t.source_pk IS NOT NULL AND 1 < count(*) FILTER (panel_uuid != '')
                OVER (PARTITION BY owner_id, tariff_id ORDER BY starts_at, s.source_pk) THEN 'expired'
            ELSE 'active' END AS status
    FROM inserted s LEFT JOIN old_tariffs t ON t.source_pk = s.tariff_id
)
SELECT source_pk, coalesce(early, if(status IS NULL, 'linked', 'inserted')) AS action, status,
    if(status = 'expired', least(ends_at, termed.now - INTERVAL 1 SECOND), ends_at) AS end_date, traffic_limit_gb,
        device_limit
FROM acted LEFT JOIN termed USING (source_pk)
