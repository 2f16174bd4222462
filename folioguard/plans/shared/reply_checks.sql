-- One row per reply and data-quality rule that applies to it.
WITH replies AS $replies, gold AS (SELECT * FROM replies WHERE extractable AND extraction_result IS NOT NULL)
SELECT *, 1 AS rule_order, 'silver' AS stage, 'valid_parse' AS rule_name, well_formed AS passed FROM replies
UNION ALL SELECT *, 2, 'silver', 'has_text', length(full_text) > 50 FROM replies
UNION ALL SELECT *, 3, 'silver', 'no_parse_error', parse_error IS NULL FROM replies
UNION ALL SELECT *, 4, 'gold', 'valid_extraction', extraction_error IS NULL FROM gold
UNION ALL SELECT *, 5, 'gold', 'no_extract_error', extraction_result.error_message IS NULL FROM gold
