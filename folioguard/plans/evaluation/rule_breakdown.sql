WITH scored AS (
    SELECT prompt_name, prompt_version, format.* EXCLUDE (response_id, verdict),
        coalesce(grounded, false) AS grounded, facts.verdict = 'yes' AS expected_facts
    FROM eval_responses
    JOIN $score_expected_facts AS facts USING (response_id)
    JOIN $score_format_guidelines AS format USING (response_id)
    LEFT JOIN $score_grounding AS grounding USING (response_id)
)
SELECT
    prompt_name,
    prompt_version,
    rule_name,
    count(holds) AS evaluated,
    count(*) FILTER (holds) AS passed,
    passed / nullif(evaluated, 0) AS pass_rate
FROM scored UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(* EXCLUDE (prompt_name, prompt_version))))
GROUP BY prompt_name, prompt_version, rule_name
