-- The last attempt of each version on each document, with the first entry of either judge.
SELECT
    *,
    coalesce(correctness.verdict = 'yes' OR (correctness.score >= 0.5 AND NOT isnan(correctness.score)), false)
        AS correct
FROM (
    SELECT
        *,
        list_filter(verdicts, lambda entry: entry.scorer = 'correctness')[1] AS correctness,
        list_filter(verdicts, lambda entry: entry.scorer = 'extraction_quality')[1] AS guidelines
    FROM eval_responses
    QUALIFY response_id = max(response_id) OVER (PARTITION BY prompt_name, prompt_version, doc_id)
)
