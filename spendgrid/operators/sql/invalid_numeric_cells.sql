SELECT file_id, line_no, column_name, raw_value FROM (
    UNPIVOT (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, usage_quantity, usage, original_cost,
                    volume_cost, cost, currency_rate
             FROM export_lines
             WHERE file_id IN (SELECT file_id FROM export_files WHERE file_name LIKE '%instances-%.csv'))
    ON usage_quantity, usage, original_cost, volume_cost, cost, currency_rate
    INTO NAME column_name VALUE raw_value)
WHERE raw_value NOT IN ('N/A', 'NA', 'n/a', 'null', 'NULL', 'nan', 'NaN', 'None')
  AND NOT regexp_full_match(raw_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
