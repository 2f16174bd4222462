WITH gold AS (
    SELECT
        *,
        lower(coalesce(full_text, '')) AS source,
        CASE WHEN regexp_full_match(doc_date, '\d{4}-\d\d-\d\d') THEN TRY_CAST(doc_date AS DATE) END AS day,
        [fund_name, isin, CAST(risk_rating AS VARCHAR), ongoing_charges, client_name, jurisdiction, compliance_status]
            AS quoted
    FROM extracted_entities
)
SELECT
    file_path,
    extracted_at,
    list_filter([
        CASE WHEN len([value FOR value IN quoted IF NOT contains(source, lower(value))]) > 0
            OR NOT contains(source, lower(doc_date)) AND contains(source, lower(strftime(day, '%-d %B %Y'))) IS NOT TRUE
            THEN 'grounded' END,
        CASE WHEN list_contains(quoted || [doc_type, doc_date], '') THEN 'no_empty_strings' END,
        CASE WHEN NOT regexp_full_match(isin, '[A-Z]{2}[A-Z0-9]{10}') THEN 'isin_shape' END,
        CASE WHEN risk_rating NOT BETWEEN 1 AND 7 THEN 'bare_rating' END,
        CASE WHEN doc_date IS NOT NULL AND day IS NULL THEN 'iso_date' END,
        CASE WHEN coalesce(doc_type, '')
            NOT IN ('KIID', 'Fund Factsheet', 'Trade Confirmation', 'Compliance Report', 'Other')
            THEN 'known_type' END,
        CASE WHEN isin IS NULL AND regexp_matches(full_text, '\b[A-Z]{2}[A-Z0-9]{9}[0-9]\b') THEN 'isin_found' END,
        CASE WHEN jurisdiction NOT IN (
            'UK', 'EU', 'US', 'APAC', 'LATAM', 'United Kingdom', 'Luxembourg', 'Ireland', 'Germany', 'Japan',
            'Singapore', 'United States', 'Brazil'
        ) THEN 'known_jurisdiction' END
    ], lambda rule: rule IS NOT NULL) AS failed_rules,
    NOT list_has_any(failed_rules, ['iso_date', 'known_type', 'isin_found', 'known_jurisdiction']) AS correctness,
    NOT list_has_any(failed_rules, ['grounded', 'no_empty_strings', 'isin_shape', 'bare_rating', 'iso_date'])
        AS guidelines
FROM gold
