SELECT file_id, line_no, billing_month, instance_name, service_name, cost FROM loaded
WHERE NOT coalesce(billing_month IN ('2025-10')
  AND (coalesce(regexp_matches(instance_name, '.*prod.*', 'i'), false)
       OR coalesce(regexp_matches(service_name, '.*Storage.*', 'i'), false)), false)
