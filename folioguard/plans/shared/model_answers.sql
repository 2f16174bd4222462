-- Each distinct model response without its fences, and the JSON object in it as a map of last values.
WITH responses AS (
    SELECT response FROM eval_responses
    UNION
    SELECT extraction_result.response FROM service_replies
), unfenced AS (
    SELECT
        response,
        CASE WHEN regexp_matches(response, '^\s*```') THEN coalesce(array_to_string(list_filter(
            string_split(regexp_replace(response, '^\s+|\s+$', '', 'g'), chr(10)),
            lambda line: NOT regexp_matches(line, '^\s*```')
        ), chr(10)), '') ELSE response END AS unfenced
    FROM responses
), members AS (
    SELECT
        *,
        CASE WHEN json_valid(unfenced) AND regexp_matches(unfenced, '^\s*\{') THEN unfenced END AS object,
        json_keys(object) AS keys,
        json_extract(object, '$.*') AS contents
    FROM unfenced
)
SELECT
    response,
    unfenced,
    map_from_entries(list_filter(
        list_transform(keys, lambda key, i: (key, {'text': contents[i] ->> '$', 'kind': json_type(contents[i])})),
        lambda entry, i: NOT list_contains(keys[i + 1:], keys[i])
    )) AS answer
FROM members
