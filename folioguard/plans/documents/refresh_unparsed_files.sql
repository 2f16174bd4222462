WITH replies AS $replies
SELECT
    file_path,
    file_modified_at,
    file_size_bytes,
    count(parse_error) AS failed_attempts,
    CASE WHEN failed_attempts > 0 THEN 'failed'
         WHEN file_path IN (SELECT file_path FROM replies WHERE parse_error IS NULL) THEN 'changed'
         ELSE 'new' END AS reason
FROM $pdf_files AS files
LEFT JOIN replies USING (file_path, file_modified_at)
GROUP BY file_path, file_modified_at, file_size_bytes
HAVING count(reply_id) = count(parse_error)
