WITH offered AS (
    SELECT *, unnest(['audit', 'research', 'branch', 'nobody']) || '@example.com' AS viewer FROM $masked_clients
), judged AS (
    SELECT
        *,
        NOT EXISTS (
            FROM entitlements AS held WHERE user_email = viewer
            AND (persona = 'compliance' OR (persona = 'regional' AND held.jurisdiction = offered.jurisdiction))
        ) AS is_masked
    FROM offered
)
SELECT
    viewer,
    is_masked,
    doc_id,
    doc_type,
    client_name,
    if(is_masked, client_email, stored_email) AS client_email,
    if(is_masked, client_phone, stored_phone) AS client_phone,
    jurisdiction,
    if(is_masked, reference_number, stored_reference) AS reference_number,
    compliance_status,
    extracted_value
FROM judged
WHERE NOT is_masked OR viewer IN (SELECT user_email FROM entitlements WHERE persona = 'analyst')
