SELECT * EXCLUDE (instrument_type, sensitivity, extraction_date, confidence_score)
FROM (
    SELECT 'COMPLIANCE — Full Access' AS view_label, * FROM client_documents
    UNION ALL
    SELECT 'ANALYST — Governed Access', * FROM $governed_client_view
)
