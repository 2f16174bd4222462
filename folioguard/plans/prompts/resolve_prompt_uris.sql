WITH calls AS (
    SELECT
        reply_id,
        prompt_uri,
        extracted_at,
        unnest(regexp_extract(
            prompt_uri, '^prompts:/([^/@]+)(?:/([0-9]{1,18})|@([^/@]+))$', ['name', 'number', 'alias']
        ))
    FROM service_replies
    WHERE prompt_uri IS NOT NULL
), targets AS (
    SELECT *, coalesce(TRY_CAST(number AS BIGINT), (
        SELECT prompt_version FROM $accepted_moves
        WHERE prompt_name = calls.name AND alias_name = calls.alias AND changed_at <= extracted_at AND calls.alias != ''
        ORDER BY changed_at DESC, move_id DESC LIMIT 1
    )) AS target
    FROM calls
)
SELECT
    reply_id,
    prompt_uri,
    nullif(name, '') AS prompt_name,
    prompt_version,
    commit_message,
    CASE WHEN name = '' THEN 'invalid_uri'
         WHEN prompt_version IS NOT NULL THEN 'resolved'
         WHEN number != '' THEN 'unknown_version'
         ELSE 'alias_not_set' END AS status
FROM targets LEFT JOIN prompt_versions ON prompt_versions.prompt_name = name AND prompt_version = target
