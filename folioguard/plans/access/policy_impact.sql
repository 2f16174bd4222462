SELECT
    jurisdiction,
    count(*) AS total_rows,
    count(*) FILTER (visible) AS visible_rows,
    total_rows - visible_rows AS hidden_rows,
    count(*) FILTER (visible AND client_email != stored_email) AS changed_emails,
    count(*) FILTER (visible AND client_phone != stored_phone) AS changed_phones,
    count(*) FILTER (visible AND reference_number != stored_reference) AS changed_references
FROM (SELECT *, jurisdiction IN ('UK', 'EU') AS visible FROM $masked_clients)
GROUP BY jurisdiction
