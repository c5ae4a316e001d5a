SELECT panel_uuid, ts::DATE AS usage_date, coalesce(node_uuid, '') AS node_uuid, sum(byte_count)::BIGINT AS total_bytes,
    count(*) AS reports, max(ts) AS last_report_at
FROM (SELECT DISTINCT * FROM traffic_samples WHERE metric = 'usage' AND panel_uuid IS NOT NULL AND byte_count > 0)
GROUP BY 1, 2, 3
