-- uses: typed_lines
SELECT file_path, line_no, fault, line_text FROM typed_lines WHERE fault IS NOT NULL
