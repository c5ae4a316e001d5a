WITH audit_log AS (
    SELECT row_id, user_id, subscription_id,
        j->>'action' AS action,
        j->>'status' AS status,
        j->>'request_path' AS request_path,
        j->>'user_agent' AS user_agent,
        try_cast(j->>'created_at' AS TIMESTAMPTZ) AS created_at
    FROM (SELECT *, try_cast(row_json AS JSON) AS j FROM backup_rows WHERE table_name = 'audit_log')
)
SELECT row_id AS id, user_id, coalesce(action, '') AS action, coalesce(status, '') AS status,
    regexp_replace(coalesce(request_path, ''), '^([-=+@\t\r])', '''\1') AS request_path,
    regexp_replace(coalesce(user_agent, '')[:200], '^([-=+@\t\r])', '''\1') AS user_agent, created_at
FROM audit_log
