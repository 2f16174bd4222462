-- Each version of the busiest tenant's extractor with each test document.
SELECT prompt_name, prompt_version, template, doc_id, doc_type, parsed_text
FROM prompt_versions
JOIN (SELECT DISTINCT *, 'main.fund_docs.doc_extractor' AS prompt_name FROM eval_test_corpus) USING (prompt_name)
