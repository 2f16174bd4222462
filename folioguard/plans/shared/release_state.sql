-- Each prompt's staging, production and previous version.
SELECT
    prompt_name,
    max(prompt_version) FILTER (alias_name = 'staging') AS staging_version,
    max(prompt_version) FILTER (alias_name = 'production') AS production_version,
    max(prompt_version) FILTER (alias_name = 'production_previous') AS previous_version
FROM $apply_alias_moves
GROUP BY prompt_name
