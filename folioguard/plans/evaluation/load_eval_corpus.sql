WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(expected_facts) THEN expected_facts END AS valid FROM eval_test_corpus
)
SELECT
    doc_id,
    doc_type,
    parsed_text,
    CASE WHEN json_type(valid) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(valid, '$[*]'))
        THEN valid ->> '$[*]' END AS facts,
    CASE WHEN coalesce(parsed_text, '') = '' THEN 'no_text'
         WHEN facts IS NULL THEN 'bad_facts'
         WHEN len(facts) = 0 THEN 'no_facts'
         ELSE 'ok' END AS status
FROM documents
