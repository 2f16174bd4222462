SELECT
    doc_id,
    CASE WHEN length(prompt) <= 1000
        THEN '{"chars":' || length(prompt) || ',"digest":"' || sha256(prompt) || '"}' END AS response,
    CASE WHEN prompt IS NULL THEN 'no text' WHEN length(prompt) > 1000 THEN 'input too long' END AS error_message
FROM (SELECT DISTINCT doc_id, 'Extract as JSON: ' || parsed_text AS prompt FROM eval_test_corpus)
