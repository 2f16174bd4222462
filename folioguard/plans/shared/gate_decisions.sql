-- The decision on each row of counts, which the enclosing statement defines.
SELECT
    * EXCLUDE (n, correct, compliant),
    n AS num_records,
    correct / n AS avg_correctness,
    compliant / n AS avg_guidelines,
    correct >= 0.7 * n AND compliant >= 0.8 * n AS gate_passed,
    CASE WHEN NOT gate_passed THEN concat_ws(
        '; ',
        CASE WHEN correct < 0.7 * n THEN printf('Correctness %.3f < 0.7', (2000 * correct + n) // (2 * n) / 1000) END,
        CASE WHEN compliant < 0.8 * n THEN printf('Guidelines %.3f < 0.8', (2000 * compliant + n) // (2 * n) / 1000) END
    ) END AS reason
FROM counts
