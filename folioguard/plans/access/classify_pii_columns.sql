WITH cells AS (
    SELECT 'client_documents' AS table_name, column_name, value FROM client_documents UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (COLUMNS(* EXCLUDE (extracted_value, extraction_date, confidence_score))))
    UNION ALL
    SELECT 'entitlements', column_name, value FROM entitlements UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'prompt_aliases', column_name, value FROM prompt_aliases UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (prompt_name, alias_name, actor))
)
SELECT
    table_name,
    column_name,
    count(text) AS value_count,
    avg(regexp_full_match(text, '[^@\s\v]+@[^@\s\v]+\.[A-Za-z]{2,}')::INTEGER) AS email_share,
    avg(regexp_full_match(text, '\+[0-9][0-9 -]{6,}[0-9]')::INTEGER) AS phone_share,
    avg(regexp_full_match(text, '[A-Z]{2,3}-[A-Z]{2}-[0-9]{4}-[0-9]+')::INTEGER) AS reference_share,
    CASE WHEN email_share >= 0.8 THEN 'pii_email'
         WHEN phone_share >= 0.8 THEN 'pii_phone'
         WHEN reference_share >= 0.8 THEN 'pii_reference' END AS proposed_tag
FROM (SELECT *, nullif(trim(value, ' '), '') AS text FROM cells)
GROUP BY table_name, column_name
