WITH answers AS $model_answers, fields AS (
    SELECT prompt_name, doc_id, production.answer AS live, staging.answer AS staged,
        unnest(list_distinct(list_concat(map_keys(production.answer), map_keys(staging.answer)))) AS field_name
    FROM $paired_responses AS pairs
    LEFT JOIN answers AS production ON production.response = production_response
    LEFT JOIN answers AS staging ON staging.response = staging_response
)
SELECT
    prompt_name,
    doc_id,
    field_name,
    if(map_contains(live, field_name), live[field_name].text, 'N/A') AS production_value,
    if(map_contains(staged, field_name), staged[field_name].text, 'N/A') AS staging_value,
    production_value IS DISTINCT FROM staging_value AS differs
FROM fields
