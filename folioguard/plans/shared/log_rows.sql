-- The access log, flattened, with its repeats.
SELECT
    event_id,
    event_time,
    CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_day,
    user_identity.email AS user_email,
    action_name,
    request_params['full_name_arg'] AS table_accessed,
    request_params['source_table'] AS source_table,
    response.status_code AS status_code,
    action_name IN ('commandSubmit', 'getTable', 'selectFromTable') AS is_read,
    starts_with(table_accessed, 'main.fund_docs.') AS is_governed
FROM access_audit
