WITH RECURSIVE edges AS $derivations, arrivals (table_name, arrived_at) AS (
    SELECT 'main.fund_docs.client_documents', TIMESTAMPTZ '-infinity'
    UNION
    SELECT target, event_time FROM arrivals JOIN edges ON source = table_name AND arrived_at <= event_time
), exposed AS (
    SELECT table_name, min(arrived_at) AS exposed_at FROM arrivals GROUP BY table_name HAVING isfinite(exposed_at)
)
SELECT table_name, user_email, exposed_at, count(DISTINCT event_id) AS read_count, min(event_time) AS first_read,
    max(event_time) AS last_read
FROM exposed JOIN $log_rows ON table_accessed = table_name
WHERE is_read AND status_code = 200 AND event_time >= exposed_at
GROUP BY ALL
