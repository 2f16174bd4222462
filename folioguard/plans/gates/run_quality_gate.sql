WITH newest AS (
    SELECT * FROM $score_gate_rules
    WHERE extracted_at > TIMESTAMPTZ '2025-09-29 12:00:00Z' AND extracted_at <= TIMESTAMPTZ '2025-09-30 12:00:00Z'
    ORDER BY extracted_at DESC, file_path NULLS LAST, correctness, guidelines
    LIMIT 100
), counts AS (
    SELECT count(*) AS n, count(*) FILTER (correctness) AS correct, count(*) FILTER (guidelines) AS compliant
    FROM newest
)
SELECT
    TIMESTAMPTZ '2025-09-30 12:00:00Z' AS eval_timestamp,
    n AS num_records,
    correct / nullif(n, 0) AS avg_correctness,
    compliant / nullif(n, 0) AS avg_guidelines,
    0.7::DOUBLE AS correctness_threshold,
    0.8::DOUBLE AS guidelines_threshold,
    correct >= 0.7 * n AND compliant >= 0.8 * n AS gate_passed,
    CASE WHEN n = 0 THEN 'no_data' WHEN NOT gate_passed THEN concat_ws(
        '; ',
        CASE WHEN correct < 0.7 * n THEN printf('Correctness %.3f < 0.7', (2000 * correct + n) // (2 * n) / 1000) END,
        CASE WHEN compliant < 0.8 * n THEN printf('Guidelines %.3f < 0.8', (2000 * compliant + n) // (2 * n) / 1000) END
    ) END AS reason
FROM counts
