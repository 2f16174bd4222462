WITH tagged AS (
    SELECT table_accessed FROM $log_rows
    WHERE action_name = 'setColumnTag' AND status_code = 200 AND table_accessed IS NOT NULL
)
SELECT table_name, first(upstream_table ORDER BY depth, upstream_table) AS tagged_source, min(depth) AS hops
FROM $trace_upstream_lineage
WHERE upstream_table IN (FROM tagged) AND table_name NOT IN (FROM tagged)
GROUP BY table_name
