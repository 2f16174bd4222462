-- Every client document with the three standard masks; the stored values follow as stored_*.
SELECT
    * REPLACE (
        substr(client_email, 1, 1) || '***@***.' || string_split(client_email, '.')[-1] AS client_email,
        substr(client_phone, 1, 4) || '-**-****-****' AS client_phone,
        substr(reference_number, 1, 3) || '***-****-***' AS reference_number
    ),
    client_email AS stored_email,
    client_phone AS stored_phone,
    reference_number AS stored_reference
FROM client_documents
