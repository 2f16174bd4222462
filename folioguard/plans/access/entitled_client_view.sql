SELECT * FROM client_documents
WHERE jurisdiction IN (SELECT jurisdiction FROM entitlements WHERE user_email = 'branch@example.com')
