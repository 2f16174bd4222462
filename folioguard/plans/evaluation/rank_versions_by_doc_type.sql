SELECT
    prompt_name,
    doc_type,
    prompt_version,
    count(*) AS num_documents,
    count(*) FILTER (correct) / count(*) AS correct_share,
    CAST(row_number() OVER (
        PARTITION BY prompt_name, doc_type ORDER BY correct_share DESC, num_documents DESC, prompt_version DESC
    ) AS INTEGER) AS version_rank
FROM $last_responses AS responses
JOIN $load_eval_corpus AS corpus USING (doc_id)
GROUP BY prompt_name, doc_type, prompt_version
