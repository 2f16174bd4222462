-- Per hour of gate runs, over all of them and over the last day's: the count, the means and the status.
WITH runs AS (
    SELECT
        time_bucket(INTERVAL 1 HOUR, eval_timestamp) AS eval_hour,
        eval_timestamp > TIMESTAMPTZ '2025-09-29 12:00:00Z'
            AND eval_timestamp <= TIMESTAMPTZ '2025-09-30 12:00:00Z' AS in_last_day,
        CAST(TRY_CAST(avg_correctness AS DECIMAL(18, 9)) * 1000000000::HUGEINT AS HUGEINT) AS correctness,
        CAST(TRY_CAST(avg_guidelines AS DECIMAL(18, 9)) * 1000000000::HUGEINT AS HUGEINT) AS guidelines
    FROM quality_gate_history
    WHERE eval_timestamp IS NOT NULL
)
SELECT
    in_last_day,
    eval_hour,
    count(*) AS num_evaluations,
    (sum(correctness) // nullif(count(correctness), 0) + 500000) // 1000000 / 1000 AS avg_correctness,
    (sum(guidelines) // nullif(count(guidelines), 0) + 500000) // 1000000 / 1000 AS avg_guidelines,
    CASE WHEN sum(correctness) < 700000000 * count(correctness) THEN 'ALERT: Quality below threshold'
         WHEN sum(correctness) < 800000000 * count(correctness) THEN 'WARNING: Quality degrading'
         ELSE 'OK' END AS status
FROM runs
GROUP BY GROUPING SETS ((eval_hour), (eval_hour, in_last_day))
