SELECT file_id, line_no, service_name, plan_name, cost FROM loaded
WHERE regexp_matches(service_name, 'Bare Metal.*', 'i') AND regexp_matches(plan_name, '.*Ghz.*', 'i')
