SELECT * FROM $masked_client_view WHERE jurisdiction IN ('UK', 'EU')
