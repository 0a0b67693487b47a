SELECT service_name,
       round_even(sum(CAST(cost AS DECIMAL(38,12))), 2)::DOUBLE AS total_cost,
       round_even(sum(CAST(original_cost AS DECIMAL(38,12))), 2)::DOUBLE AS original_cost,
       count(DISTINCT instance_name) AS unique_instances,
       count(DISTINCT billing_month) AS months_active
FROM loaded
WHERE regexp_matches(instance_name, '.*PROD.*', 'i') AND regexp_matches(service_name, '.*Power Virtual Server.*', 'i')
GROUP BY service_name
