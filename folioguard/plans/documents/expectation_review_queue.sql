SELECT file_path, file_modified_at, reply_id, parse_error, list(rule_name ORDER BY rule_order) AS failed_rules
FROM $reply_checks
WHERE is_last AND NOT passed
GROUP BY ALL
