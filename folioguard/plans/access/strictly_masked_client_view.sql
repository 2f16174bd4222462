SELECT * EXCLUDE (stored_email, stored_phone, stored_reference) REPLACE (
    if(NOT regexp_full_match(stored_email, '[^@\s\v]+@[^@\s\v]+\.[A-Za-z]+'), '***', client_email) AS client_email,
    if(length(stored_phone) < 8, '***', client_phone) AS client_phone,
    if(length(stored_reference) < 6, '***', reference_number) AS reference_number
)
FROM $masked_clients
