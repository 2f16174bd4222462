SELECT
    move_id,
    moves.prompt_name,
    prompt_version,
    changed_at,
    actor,
    max(decided_at) FILTER (decision = 'BLOCK') AS last_blocked_at,
    if(last_blocked_at IS NULL, 'not_reviewed', 'blocked') AS finding
FROM $accepted_moves AS moves
LEFT JOIN prompt_cicd_audit AS reviews ON reviews.prompt_name = moves.prompt_name
    AND staging_version = prompt_version AND decided_at <= changed_at + INTERVAL 1 MINUTE
WHERE alias_name = 'production'
GROUP BY move_id, moves.prompt_name, prompt_version, changed_at, actor
HAVING count(*) FILTER (decision = 'PROMOTE') = 0
