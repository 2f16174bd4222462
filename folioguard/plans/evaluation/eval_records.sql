SELECT
    response_id,
    prompt_name,
    doc_id,
    parsed_text AS source_text,
    {'query': format(
        'Extract structured data from this {} document (prompt: {})', coalesce(doc_type, 'unknown'), prompt_version
    )} AS inputs,
    {'response': unfenced} AS outputs,
    {'expected_facts': facts} AS expectations
FROM eval_responses
JOIN $load_eval_corpus AS corpus USING (doc_id)
JOIN $model_answers AS answers USING (response)
