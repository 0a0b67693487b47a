SELECT arg_min(account_name, file_name) AS account_name, arg_min(account_owner_id, file_name) AS account_owner_id,
       min(rate) AS min_rate, max(rate) AS max_rate, count(DISTINCT rate) AS distinct_rates
FROM file_meta WHERE file_id IN (SELECT file_id FROM export_lines)
HAVING count(*) > 0
