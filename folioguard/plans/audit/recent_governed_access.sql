SELECT event_time, user_email, action_name, table_accessed, status_code
FROM $log_rows
WHERE is_governed
    AND event_time > TIMESTAMPTZ '2025-09-30 11:00:00Z' AND event_time <= TIMESTAMPTZ '2025-09-30 12:00:00Z'
ORDER BY event_time DESC, event_id DESC
LIMIT 20
