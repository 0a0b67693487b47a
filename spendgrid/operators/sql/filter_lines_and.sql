SELECT file_id, line_no, billing_month, instance_name, service_name, cost FROM loaded
WHERE regexp_matches(instance_name, '.*PROD.*', 'i') AND regexp_matches(service_name, '.*Power Virtual Server.*', 'i')
