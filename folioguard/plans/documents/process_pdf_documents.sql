SELECT
    file_path,
    file_modified_at,
    full_text,
    gold.* EXCLUDE (reply_id, file_path, extracted_at),
    page_count,
    parsed_at,
    gold.extracted_at
FROM $pdf_files AS files
JOIN $replies AS replies USING (file_path, file_modified_at)
JOIN $decode_gold_entities AS gold USING (reply_id, file_path)
WHERE is_last AND extractable
