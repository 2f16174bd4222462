SELECT
    file_path,
    extracted_at,
    'Extract structured data from this document: ' || substr(coalesce(full_text, ''), 1, 500) || '...' AS query,
    CAST(to_json(struct_pack(
        doc_type, fund_name, isin, risk_rating := CAST(risk_rating AS VARCHAR), ongoing_charges, doc_date,
        client_name, jurisdiction, compliance_status
    )) AS VARCHAR) AS response,
    [
        'doc_type should be one of: KIID, Fund Factsheet, Trade Confirmation, Compliance Report, Other',
        'If ISIN is present in the text, it should be extracted',
        'Dates should be in YYYY-MM-DD format',
        'jurisdiction should be a valid country or region'
    ] AS expected_facts
FROM extracted_entities
WHERE extracted_at > TIMESTAMPTZ '2025-09-29 12:00:00Z' AND extracted_at <= TIMESTAMPTZ '2025-09-30 12:00:00Z'
