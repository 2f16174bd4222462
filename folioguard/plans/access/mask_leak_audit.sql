WITH clients AS $masked_clients, cells (doc_id, column_name, stored, masked) AS (
    SELECT doc_id, 'client_email', stored_email, client_email FROM clients
    UNION ALL SELECT doc_id, 'client_phone', stored_phone, client_phone FROM clients
    UNION ALL SELECT doc_id, 'reference_number', stored_reference, reference_number FROM clients
)
SELECT doc_id, column_name, CAST(length(stored) AS INTEGER) AS value_length
FROM cells
WHERE stored != '' AND contains(masked, stored)
