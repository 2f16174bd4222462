SELECT
    user_email,
    action_name,
    table_accessed,
    min(event_time) AS first_access,
    count(DISTINCT event_id) AS access_count,
    min(min(event_time)) OVER (PARTITION BY user_email) > TIMESTAMPTZ '2025-09-29 12:00:00Z' AS is_new_user
FROM $log_rows
WHERE is_read AND is_governed AND user_email IS NOT NULL AND event_time <= TIMESTAMPTZ '2025-09-30 12:00:00Z'
GROUP BY user_email, action_name, table_accessed
QUALIFY first_access > TIMESTAMPTZ '2025-09-29 12:00:00Z'
