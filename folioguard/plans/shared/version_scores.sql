-- Per version, each judge's result as a whole numerator and denominator.
WITH marks AS (
    SELECT
        *,
        CAST(TRY_CAST(correctness.score AS DECIMAL(18, 9)) * 1000000000::HUGEINT AS HUGEINT) AS correctness_mark,
        CAST(TRY_CAST(guidelines.score AS DECIMAL(18, 9)) * 1000000000::HUGEINT AS HUGEINT) AS guidelines_mark
    FROM $last_responses AS responses SEMI JOIN eval_test_corpus USING (doc_id)
)
SELECT
    prompt_name,
    prompt_version,
    count(*) AS num_records,
    coalesce(sum(correctness_mark), count(*) FILTER (correctness.verdict = 'yes')) AS correct,
    coalesce(nullif(count(correctness_mark), 0) * 1000000000, count(*)) AS correct_of,
    coalesce(sum(guidelines_mark), count(*) FILTER (guidelines.verdict = 'yes')) AS compliant,
    coalesce(nullif(count(guidelines_mark), 0) * 1000000000, count(*)) AS compliant_of
FROM marks
GROUP BY prompt_name, prompt_version
