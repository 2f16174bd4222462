SELECT
    reply_id,
    file_path,
    fields['doc_type'].text AS doc_type,
    fields['fund_name'].text AS fund_name,
    fields['isin'].text AS isin,
    CASE WHEN fields['risk_rating'].kind LIKE '%BIGINT' OR regexp_full_match(fields['risk_rating'].text, '[0-9]+')
        THEN TRY_CAST(fields['risk_rating'].text AS INTEGER) END AS risk_rating,
    fields['ongoing_charges'].text AS ongoing_charges,
    fields['doc_date'].text AS doc_date,
    fields['client_name'].text AS client_name,
    fields['jurisdiction'].text AS jurisdiction,
    fields['compliance_status'].text AS compliance_status,
    extraction_error,
    extracted_at
FROM $replies
WHERE extraction_result IS NOT NULL
