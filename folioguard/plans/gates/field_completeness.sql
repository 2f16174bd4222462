WITH gold AS (
    SELECT
        * EXCLUDE (file_path, full_text, extraction_error, page_count, parsed_at, extracted_at)
            REPLACE (CAST(risk_rating AS VARCHAR) AS risk_rating),
        extracted_at > TIMESTAMPTZ '2025-09-29 12:00:00Z' AS recent
    FROM extracted_entities
    WHERE extraction_error IS NULL AND extracted_at <= TIMESTAMPTZ '2025-09-30 12:00:00Z'
)
SELECT
    doc_type,
    field_name,
    count(*) FILTER (recent) AS recent_rows,
    count(*) FILTER (NOT recent) AS earlier_rows,
    count(*) FILTER (recent AND value != '') / nullif(recent_rows, 0) AS recent_share,
    count(*) FILTER (NOT recent AND value != '') / nullif(earlier_rows, 0) AS earlier_share
FROM gold UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (doc_type, recent))))
GROUP BY doc_type, field_name
