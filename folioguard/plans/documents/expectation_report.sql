SELECT
    CAST(parsed_at AT TIME ZONE 'UTC' AS DATE) AS parsed_day,
    stage,
    rule_name,
    count(*) FILTER (passed) AS passed_rows,
    count(*) FILTER (NOT passed) AS failed_rows
FROM $reply_checks
GROUP BY ALL
