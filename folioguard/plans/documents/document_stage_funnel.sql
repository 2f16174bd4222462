SELECT
    nullif(regexp_extract(file_path, '^/landing/([^/]+)/', 1), '') AS tenant,
    count(*) AS uploaded_files,
    count(reply_id) AS answered_files,
    count(reply_id) FILTER (parse_error IS NULL) AS parsed_files,
    count(*) FILTER (extractable) AS extractable_files,
    count(*) FILTER (extractable AND extraction_error IS NULL) AS extracted_files
FROM $pdf_files AS files
LEFT JOIN (FROM $replies WHERE is_last) USING (file_path, file_modified_at)
GROUP BY tenant
