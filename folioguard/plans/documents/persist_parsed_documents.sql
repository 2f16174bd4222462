SELECT reply_id, file_path, file_modified_at, full_text, page_count, parsed_at FROM $replies WHERE parse_error IS NULL
