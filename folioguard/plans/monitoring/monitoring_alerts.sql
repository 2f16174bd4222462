WITH newcomers AS (
    SELECT user_email FROM $log_rows
    WHERE is_read AND is_governed AND user_email IS NOT NULL
    GROUP BY user_email
    HAVING min(event_time) > TIMESTAMPTZ '2025-09-29 12:00:00Z'
        AND min(event_time) <= TIMESTAMPTZ '2025-09-30 12:00:00Z'
), alerts (alert_name, metric_value, threshold) AS (
    SELECT 'quality_drift', min(avg_correctness), 0.7::DOUBLE FROM $quality_drift
    UNION ALL SELECT 'parse_failures', failure_rate, 0.1 FROM $parse_failure_rate
    UNION ALL SELECT 'blocked_promotions', blocked_count, 0 FROM $blocked_promotions
    UNION ALL SELECT 'new_users', count(*), 0 FROM newcomers
)
SELECT *, if(alert_name = 'quality_drift', metric_value < threshold, metric_value > threshold) IS TRUE AS fired
FROM alerts
