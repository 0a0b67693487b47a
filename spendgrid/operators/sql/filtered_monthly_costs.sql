SELECT billing_month,
       CAST(round_even(sum(CAST(cost AS DECIMAL(38,12))), 2) AS DOUBLE) AS total_cost,
       CAST(round_even(sum(CAST(original_cost AS DECIMAL(38,12))), 2) AS DOUBLE) AS original_cost,
       count(DISTINCT instance_name) AS unique_instances,
       count(DISTINCT service_name) AS unique_services
FROM loaded
WHERE regexp_matches(instance_name, '.*PROD.*', 'i') AND regexp_matches(service_name, '.*Power Virtual Server.*', 'i')
  AND billing_month IS NOT NULL
GROUP BY billing_month
