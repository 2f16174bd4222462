WITH RECURSIVE edges AS (SELECT DISTINCT source, target FROM $derivations),
paths (source, target, depth) USING KEY (source, target) AS (
    SELECT source, target, 1 FROM edges
    UNION ALL
    SELECT DISTINCT paths.source, edges.target, depth + 1
    FROM paths JOIN edges ON edges.source = paths.target
    WHERE paths.source != edges.target AND NOT EXISTS (
        FROM recurring.paths AS known WHERE known.source = paths.source AND known.target = edges.target
    )
)
SELECT target AS table_name, source AS upstream_table, depth, source NOT IN (SELECT target FROM edges) AS is_origin
FROM paths
