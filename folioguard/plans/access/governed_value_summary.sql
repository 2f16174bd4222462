SELECT
    CASE grouping(jurisdiction, doc_type) WHEN 0 THEN 'detail' WHEN 1 THEN 'jurisdiction' ELSE 'total' END
        AS summary_level,
    jurisdiction,
    doc_type,
    count(*) AS document_count,
    count(DISTINCT client_name) AS client_count,
    count(*) FILTER (compliance_status IN ('Under Review', 'Flagged', 'Escalated')) AS open_cases,
    CAST(sum(extracted_value) AS DECIMAL(25, 2)) AS total_value,
    avg(confidence_score) AS avg_confidence
FROM $filtered_client_view
GROUP BY ROLLUP (jurisdiction, doc_type)
HAVING count(*) > 0
