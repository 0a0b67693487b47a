SELECT billing_month,
       CAST(round_even(sum(CAST(cost AS DECIMAL(38,12))), 2) AS DOUBLE) AS total_cost,
       CAST(round_even(sum(CAST(original_cost AS DECIMAL(38,12))), 2) AS DOUBLE) AS original_cost,
       count(DISTINCT service_name) AS unique_services,
       count(DISTINCT instance_name) AS unique_instances
FROM loaded WHERE billing_month IS NOT NULL GROUP BY billing_month
