-- The documents on which both the production and a different staging version of a prompt ran.
WITH responses AS $last_responses
SELECT
    state.*,
    production.doc_id,
    production.response AS production_response,
    staging.response AS staging_response,
    production.correct AS production_correct,
    staging.correct AS staging_correct
FROM $release_state AS state
JOIN responses AS production
    ON production.prompt_name = state.prompt_name AND production.prompt_version = production_version
JOIN responses AS staging
    ON staging.prompt_name = state.prompt_name AND staging.prompt_version = staging_version
    AND staging.doc_id = production.doc_id
WHERE production_version != staging_version
