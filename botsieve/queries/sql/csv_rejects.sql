SELECT file_name, line_no, reason, line_text FROM {delivered_records} WHERE reason IS NOT NULL
