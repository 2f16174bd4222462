WITH counts AS (
    SELECT
        nullif(regexp_extract(file_path, '^/landing/([^/]+)/', 1), '') AS tenant,
        CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS eval_day,
        count(*) AS n,
        count(*) FILTER (correctness) AS correct,
        count(*) FILTER (guidelines) AS compliant
    FROM $score_gate_rules
    WHERE extracted_at IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM $gate_decisions
