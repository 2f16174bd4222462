WITH starts AS (
    SELECT * FROM prompt_aliases JOIN prompt_versions USING (prompt_name, prompt_version)
    WHERE alias_name = 'production'
    QUALIFY prompt_version
        IS DISTINCT FROM lag(prompt_version) OVER (PARTITION BY prompt_name ORDER BY changed_at, move_id)
)
SELECT
    prompt_name,
    CAST(row_number() OVER in_order AS INTEGER) AS period_number,
    prompt_version,
    changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to,
    actor,
    commit_message,
    row_number() OVER (PARTITION BY prompt_name, prompt_version ORDER BY changed_at, move_id) > 1 AS is_rollback
FROM starts
WINDOW in_order AS (PARTITION BY prompt_name ORDER BY changed_at, move_id)
