SELECT
    * EXCLUDE (full_text, extraction_error, page_count, parsed_at, extracted_at),
    CASE WHEN lower(trim(jurisdiction, ' ')) IN ('united kingdom', 'uk') THEN 'UK'
         WHEN lower(trim(jurisdiction, ' ')) IN ('luxembourg', 'ireland', 'germany', 'eu') THEN 'EU'
    END AS jurisdiction_code,
    extraction_error,
    page_count,
    extracted_at
FROM extracted_entities
WHERE jurisdiction_code IS NOT NULL
