WITH clients AS $masked_clients, emails (table_name, column_name, email) AS (
    SELECT 'client_documents', 'client_email', client_email FROM client_documents
    UNION ALL SELECT 'entitlements', 'user_email', user_email FROM entitlements
    UNION ALL SELECT 'prompt_aliases', 'actor', actor FROM prompt_aliases
    UNION ALL SELECT 'access_audit', 'user_identity.email', user_identity.email FROM access_audit
), cells (table_name, column_name, pii_tag, masked_value) AS (
    SELECT table_name, column_name, 'pii_email', substr(email, 1, 1) || '***@***.' || string_split(email, '.')[-1]
    FROM emails
    UNION ALL SELECT 'client_documents', 'client_phone', 'pii_phone', client_phone FROM clients
    UNION ALL SELECT 'client_documents', 'reference_number', 'pii_reference', reference_number FROM clients
)
SELECT *, count(*) AS row_count FROM cells GROUP BY ALL
