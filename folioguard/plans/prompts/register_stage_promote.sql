WITH added AS (
    SELECT prompt_name, count(*) AS added, max(prompt_version) AS newest, arg_max(template, prompt_version) AS template
    FROM $register_prompt_versions
    GROUP BY prompt_name
)
SELECT
    prompt_name,
    added AS versions_added,
    added + (SELECT count(*) FROM prompt_versions WHERE prompt_name = added.prompt_name) AS total_versions,
    newest AS staging_version,
    newest AS production_version,
    coalesce(state.production_version, state.previous_version) AS previous_version,
    substr(template, 1, 80) || '...' AS production_preview
FROM added LEFT JOIN $release_state AS state USING (prompt_name)
