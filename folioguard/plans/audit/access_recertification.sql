WITH held AS (
    SELECT lower(user_email) AS person, count(DISTINCT (persona, jurisdiction)) AS grants
    FROM entitlements WHERE user_email IS NOT NULL GROUP BY ALL
), used AS (
    SELECT lower(user_email) AS person, count(DISTINCT event_id) AS events, max(event_time) AS last_read
    FROM $log_rows WHERE is_read AND is_governed AND status_code = 200 AND user_email IS NOT NULL GROUP BY ALL
)
SELECT
    person AS user_email,
    coalesce(grants, 0) AS grant_count,
    coalesce(events, 0) AS read_count,
    last_read,
    CASE WHEN grants IS NULL THEN 'no_grant' WHEN events IS NULL THEN 'unused' ELSE 'active' END AS status
FROM held FULL JOIN used USING (person)
