SELECT
    count(*) AS blocked_count,
    coalesce(list(entry ORDER BY entry) FILTER (entry IS NOT NULL), []) AS block_reasons,
    max(decided_at) AS latest_block
FROM (SELECT *, 'v' || staging_version || ': ' || reason AS entry FROM prompt_cicd_audit)
WHERE decision = 'BLOCK'
    AND decided_at > TIMESTAMPTZ '2025-09-29 12:00:00Z' AND decided_at <= TIMESTAMPTZ '2025-09-30 12:00:00Z'
