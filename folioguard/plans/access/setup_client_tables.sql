-- The four stored tables hold the same rows, and only two of them carry tags.
WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM client_documents) ON COLUMNS(*) INTO NAME column_name VALUE filled
), layout AS (
    SELECT column_name, CAST(row_number() OVER () AS INTEGER) AS column_position FROM (DESCRIBE client_documents)
)
SELECT
    'client_documents' || suffix AS table_name,
    column_name,
    column_position,
    CASE WHEN suffix IN ('_masked', '_governed') THEN CASE column_name
        WHEN 'client_email' THEN 'pii_email'
        WHEN 'client_phone' THEN 'pii_phone'
        WHEN 'reference_number' THEN 'pii_reference' END END AS pii_tag,
    (SELECT count(*) FROM client_documents) AS row_count,
    (SELECT count(*) FROM client_documents) - filled AS null_count
FROM (SELECT *, unnest(['', '_masked', '_filtered', '_governed']) AS suffix FROM layout JOIN filled USING (column_name))
