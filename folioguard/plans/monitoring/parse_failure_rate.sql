SELECT
    count(*) AS total_docs,
    count(parse_error) AS failed_docs,
    (2000 * failed_docs + total_docs) // nullif(2 * total_docs, 0) / 1000 AS failure_rate,
    coalesce(list_sort(list_distinct(list(parse_error))), []) AS error_types
FROM $replies
WHERE parsed_at > TIMESTAMPTZ '2025-09-29 12:00:00Z' AND parsed_at <= TIMESTAMPTZ '2025-09-30 12:00:00Z'
