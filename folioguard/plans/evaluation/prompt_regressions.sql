SELECT prompt_name, doc_id, doc_type, production_version, staging_version,
    if(production_correct, 'regressed', 'improved') AS outcome
FROM $paired_responses AS pairs
JOIN $load_eval_corpus AS corpus USING (doc_id)
WHERE production_correct != staging_correct
