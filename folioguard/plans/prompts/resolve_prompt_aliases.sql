WITH wanted AS (
    SELECT DISTINCT prompt_name, unnest(['production', 'staging', 'dev', 'production_previous']) AS alias_name
    FROM prompt_versions
), latest AS (
    SELECT * FROM prompt_aliases JOIN prompt_versions USING (prompt_name, prompt_version)
    WHERE changed_at <= TIMESTAMPTZ '2025-09-30 12:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY prompt_name, alias_name ORDER BY changed_at DESC, move_id DESC) = 1
)
SELECT prompt_name, alias_name, move_id IS NOT NULL AS is_set, prompt_version, template, changed_at
FROM wanted LEFT JOIN latest USING (prompt_name, alias_name)
