SELECT
    doc_id,
    prompt_version,
    replace(template, '{{doc_text}}', parsed_text) AS prompt_text,
    count(response_id) AS attempts,
    parsed_text IS NOT NULL AND count(response) FILTER (error_message IS NULL) = 0 AS needs_call
FROM $extractor_runs AS runs
LEFT JOIN eval_responses USING (prompt_name, prompt_version, doc_id)
GROUP BY doc_id, prompt_version, template, parsed_text
