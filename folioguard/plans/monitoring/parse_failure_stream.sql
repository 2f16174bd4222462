WITH covered AS (
    SELECT parse_error, (epoch_us(parsed_at) + 1799999999) // 1800000000 + unnest(range(48)) AS half_hours FROM $replies
)
SELECT
    to_timestamp(half_hours * 1800) AS check_time,
    count(*) AS total_docs,
    count(parse_error) AS failed_docs,
    (2000 * failed_docs + total_docs) // (2 * total_docs) / 1000 AS failure_rate,
    failure_rate > 0.1 AS fired
FROM covered
GROUP BY half_hours
