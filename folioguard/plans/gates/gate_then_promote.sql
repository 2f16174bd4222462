WITH newest AS (
    SELECT *, 'main.' || regexp_extract(file_path, '^/landing/([^/]+)/', 1) || '.doc_extractor' AS prompt_name
    FROM $score_gate_rules
    WHERE extracted_at > TIMESTAMPTZ '2025-09-29 12:00:00Z' AND extracted_at <= TIMESTAMPTZ '2025-09-30 12:00:00Z'
    QUALIFY row_number() OVER (
        PARTITION BY prompt_name ORDER BY extracted_at DESC, file_path, correctness, guidelines
    ) <= 100
), gated AS (
    SELECT
        state.*,
        count(correctness) AS num_records,
        count(*) FILTER (correctness) >= 0.7 * count(correctness)
            AND count(*) FILTER (guidelines) >= 0.8 * count(guidelines) AS gate_passed
    FROM $release_state AS state LEFT JOIN newest USING (prompt_name)
    WHERE staging_version IS NOT NULL AND regexp_full_match(prompt_name, 'main\.[^.]+\.doc_extractor')
    GROUP BY ALL
)
SELECT
    prompt_name,
    num_records,
    gate_passed,
    CASE WHEN NOT gate_passed THEN 'blocked'
         WHEN gated.production_version = staging_version THEN 'unchanged'
         ELSE 'promoted' END AS outcome,
    staging_version,
    if(outcome = 'promoted', staging_version, gated.production_version) AS production_version,
    coalesce(if(outcome = 'promoted', gated.production_version, NULL), gated.previous_version) AS previous_version
FROM gated
