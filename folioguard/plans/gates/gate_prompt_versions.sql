-- The calls stand in for the gold table, with the reply's id as the path.
WITH extracted_entities AS (
    SELECT calls.* REPLACE (reply_id AS file_path), full_text
    FROM $decode_gold_entities AS calls JOIN $silver_parsed_documents AS texts USING (reply_id)
),
counts AS (
    SELECT
        prompt_name,
        prompt_version,
        count(*) AS n,
        count(*) FILTER (correctness) AS correct,
        count(*) FILTER (guidelines) AS compliant
    FROM $score_gate_rules AS scored LEFT JOIN $resolve_prompt_uris AS prompts ON prompts.reply_id = scored.file_path
    GROUP BY ALL
)
SELECT * FROM $gate_decisions
