WITH refused AS (
    SELECT
        *,
        event_time - lag(event_time) OVER (PARTITION BY user_email ORDER BY event_time) > INTERVAL 10 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM $log_rows WHERE status_code = 403 AND user_email IS NOT NULL)
)
SELECT user_email, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS denied_count,
    count(DISTINCT table_accessed) AS distinct_tables
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_email ORDER BY event_time) AS burst FROM refused)
GROUP BY user_email, burst
HAVING count(*) >= 5
