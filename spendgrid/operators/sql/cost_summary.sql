SELECT billing_month, service_name,
       CAST(round_even(sum(CAST(cost AS DECIMAL(38,12))), 2) AS DOUBLE) AS total_cost,
       CAST(round_even(sum(CAST(original_cost AS DECIMAL(38,12))), 2) AS DOUBLE) AS original_cost,
       CAST(round_even(sum(CAST(usage_quantity AS DECIMAL(38,12))), 2) AS DOUBLE) AS total_usage,
       count(DISTINCT instance_name) AS unique_instances
FROM loaded WHERE billing_month IS NOT NULL AND service_name IS NOT NULL
GROUP BY billing_month, service_name
