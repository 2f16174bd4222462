WITH pairs AS (FROM $trace_upstream_lineage)
SELECT 'downstream' AS direction, table_name, depth FROM pairs WHERE upstream_table = 'main.fund_docs.client_documents'
UNION ALL
SELECT 'upstream', upstream_table, depth FROM pairs WHERE table_name = 'main.fund_docs.client_documents'
