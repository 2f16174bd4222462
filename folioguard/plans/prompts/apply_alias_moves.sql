SELECT prompt_name, alias_name, prompt_version, changed_at, move_id, actor
FROM $accepted_moves
QUALIFY row_number() OVER (PARTITION BY prompt_name, alias_name ORDER BY changed_at DESC, move_id DESC) = 1
