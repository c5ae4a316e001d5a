WITH judged AS (
    SELECT source_table, try_cast(row_data AS JSON) AS j,
        CASE WHEN source_table IN ('payments', 'tickets') THEN j->>'client_id'
            WHEN source_table = 'subscriptions' THEN j->>'owner_id' END AS owner,
        source_table IN ('clients', 'tariffs')
            OR owner IN (SELECT source_pk FROM legacy_rows WHERE source_table = 'clients') AS mapped
    FROM legacy_rows
)
SELECT source_table, count(*) AS source_rows, count(*) AS archived_rows, count(*) FILTER (mapped) AS mapped_rows,
    source_rows - mapped_rows AS skipped_rows
FROM judged GROUP BY source_table
