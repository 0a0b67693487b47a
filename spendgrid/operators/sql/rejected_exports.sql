SELECT file_id, file_name, 'no_rows' AS reason FROM export_files
WHERE file_name LIKE '%instances-%.csv' AND file_id NOT IN (SELECT file_id FROM export_lines)
