WITH verdicts AS (
    SELECT
        doc_type,
        facts.verdict AS rule,
        list_filter(verdicts, lambda entry: entry.scorer = 'correctness')[1].verdict AS judge
    FROM eval_responses
    JOIN $score_expected_facts AS facts USING (response_id)
    JOIN $load_eval_corpus AS corpus USING (doc_id)
), counts AS (
    SELECT
        doc_type,
        count(*) FILTER (judge = 'yes' AND rule = 'yes') AS both_yes,
        count(*) FILTER (judge = 'no' AND rule = 'no') AS both_no,
        count(*) FILTER (judge = 'yes' AND rule = 'no') AS judge_only,
        count(*) FILTER (judge = 'no' AND rule = 'yes') AS rule_only,
        avg((judge = rule)::INTEGER) AS agreement,
        avg((judge = 'yes')::INTEGER) * avg((rule = 'yes')::INTEGER)
            + avg((judge = 'no')::INTEGER) * avg((rule = 'no')::INTEGER) AS chance
    FROM verdicts
    WHERE judge IN ('yes', 'no') AND rule IS NOT NULL
    GROUP BY doc_type
)
SELECT * EXCLUDE (chance), (agreement - chance) / nullif(1 - chance, 0) AS kappa FROM counts
