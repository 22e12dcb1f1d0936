SELECT fetched_on, file_name, line_no, clean_text FROM export_lines WHERE dropped IS NULL
