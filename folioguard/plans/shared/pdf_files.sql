-- Each uploaded PDF, once.
SELECT DISTINCT file_path, file_modified_at, file_size_bytes FROM raw_documents WHERE file_path ILIKE '%.pdf'
