-- Every reply of the hosted services, with its parse flattened and its model answer decoded.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(parsed_result) THEN parsed_result END AS reply FROM service_replies
)
SELECT
    parsed.*,
    reply IS NOT NULL AS well_formed,
    coalesce(array_to_string(reply ->> '$.document.elements[*].content', chr(10) || chr(10)), '') AS full_text,
    CASE WHEN json_type(reply, '$.document.page_count') LIKE '%BIGINT'
        THEN TRY_CAST(reply ->> '$.document.page_count' AS INTEGER) END AS page_count,
    reply ->> '$.error.message' AS parse_error,
    parse_error IS NULL AND length(full_text) > 50 AS extractable,
    coalesce(extraction_result.error_message, CASE WHEN answer IS NULL THEN 'invalid JSON' END) AS extraction_error,
    CASE WHEN extraction_error IS NULL THEN answer END AS fields,
    reply_id = max(reply_id) OVER (PARTITION BY file_path, file_modified_at) AS is_last
FROM parsed
LEFT JOIN $model_answers AS answers ON answers.response = extraction_result.response
