SELECT * EXCLUDE (stored_email, stored_phone, stored_reference) FROM $masked_clients
