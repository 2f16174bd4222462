SELECT reply_id, file_path, file_modified_at, full_text, page_count, parse_error, parsed_at FROM $replies
