SELECT DISTINCT event_id, event_day, event_time, user_email, action_name, table_accessed, source_table, status_code
FROM $log_rows
