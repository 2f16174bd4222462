WITH users AS (
    SELECT user_email, list(persona) AS personas, list(jurisdiction) FILTER (persona = 'regional') AS regions
    FROM entitlements WHERE user_email IS NOT NULL GROUP BY user_email
), sight AS (
    SELECT
        user_email,
        documents,
        CASE WHEN list_contains(personas, 'compliance') OR list_contains(regions, jurisdiction) THEN 'unmasked'
             WHEN list_contains(personas, 'analyst') THEN 'masked'
             ELSE 'hidden' END AS sees
    FROM users
    LEFT JOIN (SELECT jurisdiction, count(*) AS documents FROM client_documents GROUP BY ALL) ON true
)
SELECT
    user_email,
    CAST(coalesce(sum(documents) FILTER (sees = 'unmasked'), 0) AS BIGINT) AS unmasked_rows,
    CAST(coalesce(sum(documents) FILTER (sees = 'masked'), 0) AS BIGINT) AS masked_rows,
    CAST(coalesce(sum(documents) FILTER (sees = 'hidden'), 0) AS BIGINT) AS hidden_rows
FROM sight
GROUP BY user_email
