SELECT
    doc_id,
    prompt_version,
    doc_type,
    if(map_contains(answer, 'fund_name'), answer['fund_name'].text, 'N/A') AS fund_name,
    if(map_contains(answer, 'isin'), answer['isin'].text, 'N/A') AS isin,
    if(map_contains(answer, 'risk_rating'), answer['risk_rating'].text, 'N/A') AS risk_rating,
    if(map_contains(answer, 'ongoing_charges'), answer['ongoing_charges'].text, 'N/A') AS ongoing_charges,
    responses.correctness.verdict AS correctness,
    responses.guidelines.verdict AS extraction_quality
FROM $extractor_runs AS runs
LEFT JOIN $last_responses AS responses USING (prompt_name, prompt_version, doc_id)
LEFT JOIN $model_answers AS answers USING (response)
