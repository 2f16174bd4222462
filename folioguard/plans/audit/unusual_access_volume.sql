WITH log AS $log_rows, days AS (
    SELECT user_email, event_day AS access_day, count(DISTINCT event_id) AS read_count,
        count(DISTINCT table_accessed) AS distinct_tables
    FROM log WHERE is_read AND user_email IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT user_email, access_day, read_count, (
        SELECT CAST(coalesce(sum(read_count), 0) AS BIGINT) FROM days AS before
        WHERE before.user_email = days.user_email AND days.access_day - before.access_day BETWEEN 1 AND 7
    ) AS previous_reads, distinct_tables
    FROM days
)
SELECT * FROM compared
WHERE read_count >= 20 AND 7 * read_count > 3 * previous_reads AND access_day >= (SELECT min(event_day) + 7 FROM log)
