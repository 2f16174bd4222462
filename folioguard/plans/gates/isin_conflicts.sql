WITH usable AS (
    SELECT isin, file_path, fund_name, CAST(risk_rating AS VARCHAR) AS risk_rating, ongoing_charges
    FROM extracted_entities
    WHERE file_path IS NOT NULL AND extraction_error IS NULL AND regexp_full_match(isin, '[A-Z]{2}[A-Z0-9]{10}')
), votes AS (
    SELECT isin, field_name, value, count(DISTINCT file_path) AS votes
    FROM usable UNPIVOT (value FOR field_name IN (fund_name, risk_rating, ongoing_charges))
    WHERE value != ''
    GROUP BY ALL
)
SELECT
    isin,
    field_name,
    count(*) AS distinct_values,
    first(value ORDER BY votes DESC, value) AS majority_value,
    max(votes) AS majority_votes,
    CAST(sum(votes) - max(votes) AS BIGINT) AS other_votes
FROM votes
GROUP BY isin, field_name
HAVING count(*) > 1
