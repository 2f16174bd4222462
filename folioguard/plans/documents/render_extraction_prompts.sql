WITH documents AS (
    SELECT
        *,
        'main.' || nullif(regexp_extract(file_path, '^/landing/([^/]+)/', 1), '') || '.doc_extractor' AS prompt_name
    FROM $replies WHERE extractable
), live AS (
    SELECT * FROM prompt_versions JOIN $release_state USING (prompt_name) WHERE prompt_version = production_version
)
SELECT reply_id, prompt_name, prompt_version, replace(template, '{{doc_text}}', full_text) AS prompt_text
FROM documents LEFT JOIN live USING (prompt_name)
