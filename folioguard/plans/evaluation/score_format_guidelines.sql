WITH runs AS (
    SELECT response_id, answer, answer['doc_date'].text AS day, answer['isin'].text AS isin,
        answer['risk_rating'].text AS rating
    FROM eval_responses LEFT JOIN $model_answers AS answers USING (response)
)
SELECT
    response_id,
    answer IS NOT NULL AS valid_json,
    valid_json AND list_has_all(map_keys(answer), ['fund_name', 'isin', 'risk_rating', 'ongoing_charges', 'doc_date'])
        AS keys_present,
    valid_json AND len(list_filter(map_values(answer), lambda value: value.text = '')) = 0 AS no_empty_strings,
    valid_json AND day IS NOT DISTINCT FROM strftime(TRY_CAST(day AS DATE), '%Y-%m-%d') AS iso_date,
    valid_json AND coalesce(regexp_full_match(isin, '[A-Z]{2}[A-Z0-9]{10}'), true) AS isin_shape,
    valid_json AND coalesce(rating IN ('1', '2', '3', '4', '5', '6', '7'), true) AS bare_rating,
    if(keys_present AND no_empty_strings AND iso_date AND isin_shape AND bare_rating, 'yes', 'no') AS verdict
FROM runs
