WITH parsed AS (
    SELECT file_name, line_no, unnest(regexp_extract(
        line_text, '^\s*xray_proxy_(latency_ms|status)\{(.*)\}\s+([-+]?\d*\.?\d+(?:[eE][-+]?\d+)?)\s*$',
        ['metric', 'labels', 'number']))
    FROM text_lines WHERE file_kind = 'metrics'
), pairs AS (
    SELECT line_no, unnest(regexp_extract_all(labels, '(\w+)="((?:[^"\\]|\\.)*)"', 1)) AS label,
        replace(unnest(regexp_extract_all(labels, '(\w+)="((?:[^"\\]|\\.)*)"', 2)), '\"', '"') AS content
    FROM parsed
), samples AS (
    SELECT file_name, line_no, metric, number::DOUBLE AS reading,
        coalesce(max(content) FILTER (label = 'address'), '') AS address,
        coalesce(max(content) FILTER (label = 'instance'), '') AS instance,
        coalesce(max(content) FILTER (label = 'protocol'), '') AS protocol,
        coalesce(max(content) FILTER (label = 'name'), address) AS server_name
    FROM parsed LEFT JOIN pairs USING (line_no) WHERE metric != '' GROUP BY file_name, line_no, metric, number
)
SELECT file_name, address, instance, protocol, server_name, regexp_extract(server_name, '^[🇦-🇿]{2}') AS flag,
    if(flag = '' OR trim(server_name[3:]) = '', server_name, trim(server_name[3:])) AS display_name,
    round_even(arg_max(reading, line_no) FILTER (metric = 'latency_ms'), 0)::INTEGER AS latency_ms,
    (arg_max(reading, line_no) FILTER (metric = 'status') >= 1) IS TRUE AS is_online
FROM samples GROUP BY file_name, address, instance, protocol, server_name
