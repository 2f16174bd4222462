WITH submitted AS (
    SELECT DISTINCT
        request_params['prompt_name'] AS prompt_name,
        event_id,
        request_params['template'] AS template,
        request_params['commit_message'] AS commit_message,
        user_identity.email AS author,
        event_time AS created_at
    FROM access_audit
    WHERE action_name = 'submitPrompt' AND response.status_code = 200
)
SELECT
    prompt_name,
    coalesce((SELECT max(prompt_version) FROM prompt_versions WHERE prompt_name = submitted.prompt_name), 0)
        + row_number() OVER (PARTITION BY prompt_name ORDER BY created_at, event_id) AS prompt_version,
    * EXCLUDE (prompt_name)
FROM submitted
WHERE prompt_name != '' AND length(template) BETWEEN 1 AND 100000
