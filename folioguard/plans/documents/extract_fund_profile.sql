WITH texts AS (
    SELECT
        *,
        regexp_split_to_array(lower(full_text), '[^a-z0-9]+') AS words,
        list_filter(
            string_split(full_text, chr(10)),
            lambda line: contains(line, ':')
                AND lower(trim(split_part(line, ':', 1), ' ' || chr(9))) IN ('management company', 'fund manager')
        )[1] AS line,
        trim(substr(line, strpos(line, ':') + 1), ' ' || chr(9)) AS company
    FROM extracted_entities
)
SELECT
    file_path,
    extracted_at,
    CASE WHEN list_contains(words, 'fx') THEN 'FX'
         WHEN list_has_any(words, ['esg', 'sustainable']) THEN 'ESG'
         WHEN regexp_matches(lower(full_text), '(^|[^a-z0-9])multi-asset([^a-z0-9]|$)') THEN 'Multi-Asset'
         WHEN list_has_any(words, ['bond', 'bonds']) THEN 'Fixed Income'
         WHEN list_has_any(words, ['equity', 'equities']) THEN 'Equity'
         WHEN full_text IS NOT NULL THEN 'Other' END AS asset_class,
    CASE WHEN company != '' AND NOT contains(company, '[') THEN company END AS management_company
FROM texts
