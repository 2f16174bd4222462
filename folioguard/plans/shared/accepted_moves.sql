-- The alias moves to versions that exist.
SELECT * FROM prompt_aliases SEMI JOIN prompt_versions USING (prompt_name, prompt_version)
