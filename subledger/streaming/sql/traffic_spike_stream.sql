WITH RECURSIVE readings AS (
    SELECT panel_uuid, ts, max(byte_count) AS bytes FROM traffic_samples WHERE metric = 'counter' GROUP BY ALL
), spikes AS (
    SELECT b.panel_uuid, b.ts, b.bytes - a.bytes AS delta_bytes,
        row_number() OVER (PARTITION BY b.panel_uuid ORDER BY b.ts) AS turn
    FROM readings a JOIN readings b ON b.panel_uuid = a.panel_uuid AND b.ts = a.ts + INTERVAL 10 MINUTE
    WHERE b.bytes - a.bytes >= 5368709120
), judged(panel_uuid, turn, last_alert) AS (
    SELECT panel_uuid, turn, ts FROM spikes WHERE turn = 1
    UNION ALL
    SELECT s.panel_uuid, s.turn, if(ts > last_alert + INTERVAL 60 MINUTE, ts, last_alert)
    FROM judged j JOIN spikes s ON s.panel_uuid = j.panel_uuid AND s.turn = j.turn + 1
)
SELECT panel_uuid, ts, delta_bytes, ts = last_alert AS alerted FROM spikes JOIN judged USING (panel_uuid, turn)
