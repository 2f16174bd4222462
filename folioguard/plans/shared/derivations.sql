-- The successful derivations of one table from another.
SELECT DISTINCT source_table AS source, table_accessed AS target, event_time
FROM $log_rows
WHERE action_name = 'deriveTable' AND status_code = 200 AND source_table != table_accessed
