SELECT meta_month AS billing_month, left(arg_max(created, file_name), 10) AS created_date
FROM file_meta WHERE is_partial AND file_id IN (SELECT file_id FROM export_lines)
GROUP BY meta_month
