-- What review_prompt_releases returns, apart from the time of the run.
WITH scores AS $version_scores, contest AS (
    SELECT
        state.*,
        coalesce(staging.correct, 0) AS s,
        coalesce(staging.correct_of, 1) AS s_of,
        coalesce(staging.compliant / staging.compliant_of, 0) AS staging_guidelines,
        coalesce(production.correct, 0) AS p,
        coalesce(production.correct_of, 1) AS p_of,
        printf('%.3f', (2000 * s + s_of) // (2 * s_of) / 1000) AS s_text,
        printf('%.3f', (2000 * p + p_of) // (2 * p_of) / 1000) AS p_text
    FROM $release_state AS state
    LEFT JOIN scores AS staging
        ON staging.prompt_name = state.prompt_name AND staging.prompt_version = staging_version
    LEFT JOIN scores AS production
        ON production.prompt_name = state.prompt_name AND production.prompt_version = production_version
    WHERE staging_version IS NOT NULL
)
SELECT
    prompt_name,
    staging_version,
    production_version,
    s / s_of AS staging_correctness,
    staging_guidelines,
    CASE WHEN production_version IS NOT NULL THEN p / p_of END AS production_correctness,
    if(10 * s >= 7 * s_of AND s * p_of >= p * s_of, 'PROMOTE', 'BLOCK') AS decision,
    CASE WHEN 10 * s < 7 * s_of
            THEN format('Staging v{} correctness ({}) below threshold (0.7)', staging_version, s_text)
         WHEN production_version IS NULL
            THEN format('No existing production prompt. Staging v{} meets threshold ({} >= 0.7)',
                staging_version, s_text)
         WHEN decision = 'PROMOTE'
            THEN format('Staging v{} ({}) >= Production v{} ({})', staging_version, s_text, production_version, p_text)
         ELSE format(
            'Staging v{} ({}) < Production v{} ({}). Regression detected.',
            staging_version, s_text, production_version, p_text
         ) END AS reason
FROM contest
