SELECT user_email, action_name, table_accessed, count(*) AS access_count, min(event_time) AS first_access,
    max(event_time) AS last_access
FROM $log_rows
WHERE is_read AND is_governed
    AND event_time > TIMESTAMPTZ '2025-09-29 12:00:00Z' AND event_time <= TIMESTAMPTZ '2025-09-30 12:00:00Z'
GROUP BY ALL
ORDER BY access_count DESC
