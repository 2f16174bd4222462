SELECT prompt_name, prompt_version, num_records, correct / correct_of AS avg_correctness,
    compliant / compliant_of AS avg_guidelines
FROM $version_scores
