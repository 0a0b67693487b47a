SELECT instance_name, service_name,
       CAST(round_even(sum(CAST(cost AS DECIMAL(38,12))), 2) AS DOUBLE) AS total_cost,
       CAST(round_even(sum(CAST(original_cost AS DECIMAL(38,12))), 2) AS DOUBLE) AS original_cost,
       CAST(round_even(sum(CAST(usage_quantity AS DECIMAL(38,12))), 2) AS DOUBLE) AS total_usage,
       count(DISTINCT billing_month) AS months_active,
       arg_min(region, (file_name, line_no)) FILTER (WHERE region IS NOT NULL) AS region
FROM loaded
WHERE regexp_matches(instance_name, '.*PROD.*', 'i') AND regexp_matches(service_name, '.*Power Virtual Server.*', 'i')
GROUP BY instance_name, service_name
