WITH runs AS (
    SELECT response_id, facts, answer
    FROM eval_responses
    JOIN $load_eval_corpus AS corpus USING (doc_id)
    LEFT JOIN $model_answers AS answers USING (response)
), facts AS (
    SELECT
        *,
        regexp_extract(fact, '(?s)^(.*?) (is|are) (.*)$', ['label', 'verb', 'expected']) AS parts,
        replace(lower(parts['label']), ' ', '_') AS label,
        answer[CASE WHEN label IN ('publication_date', 'trade_date') THEN 'doc_date'
                    WHEN label = 'fund_manager' THEN 'management_company'
                    WHEN label = 'country_of_registration' THEN 'jurisdiction'
                    ELSE label END] AS stated
    FROM (SELECT response_id, answer, unnest(facts) AS fact, generate_subscripts(facts, 1) AS position FROM runs)
), missing AS (
    SELECT response_id, list(fact ORDER BY position) AS missing
    FROM facts
    WHERE (
        parts.verb != '' AND stated.kind NOT IN ('ARRAY', 'OBJECT', 'BOOLEAN') AND list_contains(
            list_transform(string_split(parts.expected, ' or '), lambda value: lower(trim(value, ' '))),
            lower(trim(stated.text, ' '))
        )
    ) IS NOT TRUE
    GROUP BY response_id
)
SELECT
    response_id,
    CAST(coalesce(len(facts), 0) AS INTEGER) AS fact_count,
    (fact_count - coalesce(len(missing), 0)) / nullif(fact_count, 0) AS supported_share,
    coalesce(missing, []) AS missing_facts,
    CASE WHEN fact_count > 0 THEN if(missing IS NULL, 'yes', 'no') END AS verdict
FROM runs LEFT JOIN missing USING (response_id)
