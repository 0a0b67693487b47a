SELECT file_id, file_name FROM export_files WHERE file_name LIKE '%instances-%.csv'
