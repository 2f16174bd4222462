SELECT
    prompt_name,
    production_version AS from_version,
    coalesce(previous_version, production_version) AS to_version,
    CASE WHEN previous_version IS NULL THEN 'no_previous'
         WHEN previous_version = production_version THEN 'unchanged'
         ELSE 'rolled_back' END AS outcome
FROM $release_state
WHERE production_version IS NOT NULL
