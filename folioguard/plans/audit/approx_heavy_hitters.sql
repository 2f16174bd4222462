WITH log AS $log_rows, mentions (dimension, item) AS (
    SELECT 'user', user_email FROM log UNION ALL SELECT 'table', table_accessed FROM log
)
SELECT dimension, item, count(*) AS estimated_count,
    CAST(sum(count(*)) OVER (PARTITION BY dimension) AS BIGINT) AS total_rows
FROM mentions
WHERE item IS NOT NULL
GROUP BY dimension, item
QUALIFY 100 * estimated_count >= total_rows
