SELECT * EXCLUDE (full_text, extraction_error, page_count, parsed_at)
FROM extracted_entities
WHERE extraction_error IS NULL AND file_path IS NOT NULL AND extracted_at IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY file_path
    ORDER BY extracted_at DESC, doc_type DESC, fund_name DESC, isin DESC, risk_rating DESC, ongoing_charges DESC,
        doc_date DESC, client_name DESC, jurisdiction DESC, compliance_status DESC
)
