WITH pointing AS (
    SELECT prompt_name, prompt_version, list(alias_name ORDER BY alias_name) AS names
    FROM $apply_alias_moves GROUP BY ALL
)
SELECT
    CASE WHEN len(parts) = 3 THEN parts[1] END AS catalog_name,
    CASE WHEN len(parts) = 3 THEN parts[2] END AS schema_name,
    prompt_name,
    prompt_version,
    substr(template, 1, 80) || '...' AS preview,
    tags['author'] AS author,
    commit_message,
    created_at,
    coalesce(names, []) AS aliases
FROM (SELECT *, string_split(prompt_name, '.') AS parts FROM prompt_versions)
LEFT JOIN pointing USING (prompt_name, prompt_version)
