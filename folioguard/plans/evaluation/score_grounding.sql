WITH runs AS (
    SELECT
        response_id,
        lower(coalesce(parsed_text, '')) AS source,
        list_filter(
            map_entries(answer),
            lambda member: member.value.kind != 'NULL' AND member.key NOT IN ('doc_type', 'asset_class')
        ) AS checked
    FROM eval_responses
    JOIN $load_eval_corpus AS corpus USING (doc_id)
    JOIN $model_answers AS answers USING (response)
    WHERE answer IS NOT NULL
)
SELECT
    response_id,
    CAST(len(checked) AS INTEGER) AS checked_values,
    list_sort([
        member.key FOR member IN checked
        IF member.value.kind IN ('ARRAY', 'OBJECT') OR (
            contains(source, lower(member.value.text))
            OR member.key = 'doc_date' AND regexp_full_match(member.value.text, '\d{4}-\d\d-\d\d')
                AND contains(source, lower(strftime(TRY_CAST(member.value.text AS DATE), '%-d %B %Y')))
        ) IS NOT TRUE
    ]) AS ungrounded_fields,
    len(ungrounded_fields) = 0 AS grounded
FROM runs
