SELECT
    decided_at,
    prompt_name,
    staging_version,
    production_version,
    CAST(round(TRY_CAST(staging_correctness AS DECIMAL(18, 9)), 3) AS DOUBLE) AS staging_score,
    CAST(round(TRY_CAST(production_correctness AS DECIMAL(18, 9)), 3) AS DOUBLE) AS prod_score,
    decision,
    reason
FROM prompt_cicd_audit
ORDER BY 1 DESC NULLS LAST, 2, 3, 4, 5, 6, 7, 8
LIMIT 50
