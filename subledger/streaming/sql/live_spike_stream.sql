-- When all readings come in one batch, none is late.
WITH RECURSIVE readings AS (
    FROM traffic_samples WHERE metric = 'counter' AND panel_uuid IS NOT NULL AND byte_count IS NOT NULL
), polls AS (
    SELECT panel_uuid, time_bucket(INTERVAL 10 MINUTE, ts) AS polled_at, byte_count, node_uuid FROM readings
    WHERE polled_at + INTERVAL 20 MINUTE <= (SELECT max(ts) FROM readings)
    QUALIFY row_number() OVER (PARTITION BY panel_uuid, polled_at ORDER BY byte_count DESC, node_uuid DESC) = 1
), spikes AS (
    SELECT b.panel_uuid, b.polled_at, b.byte_count - a.byte_count AS delta_bytes, b.node_uuid,
        row_number() OVER (PARTITION BY b.panel_uuid ORDER BY b.polled_at) AS turn
    FROM polls a JOIN polls b ON b.panel_uuid = a.panel_uuid AND b.polled_at = a.polled_at + INTERVAL 10 MINUTE
    WHERE b.byte_count - a.byte_count >= 5368709120
), judged(panel_uuid, turn, last_alert) AS (
    SELECT panel_uuid, turn, polled_at FROM spikes WHERE turn = 1
    UNION ALL
    SELECT s.panel_uuid, s.turn, if(polled_at > last_alert + INTERVAL 60 MINUTE, polled_at, last_alert)
    FROM judged j JOIN spikes s ON s.panel_uuid = j.panel_uuid AND s.turn = j.turn + 1
)
SELECT panel_uuid, polled_at, delta_bytes, node_uuid, polled_at = last_alert AS alerted
FROM spikes JOIN judged USING (panel_uuid, turn)
