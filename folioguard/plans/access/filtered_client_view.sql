SELECT * FROM client_documents WHERE jurisdiction IN ('UK', 'EU')
