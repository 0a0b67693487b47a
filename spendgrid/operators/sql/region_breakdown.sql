SELECT region, CAST(round_even(sum(CAST(cost AS DECIMAL(38,12))), 2) AS DOUBLE) AS total_cost,
       count(DISTINCT service_name) AS unique_services,
       count(DISTINCT instance_name) AS unique_instances
FROM loaded WHERE region IS NOT NULL GROUP BY region
