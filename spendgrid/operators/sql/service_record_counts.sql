SELECT service_name, count(*) AS record_count FROM loaded WHERE service_name IS NOT NULL
GROUP BY service_name ORDER BY record_count DESC, service_name LIMIT 15
