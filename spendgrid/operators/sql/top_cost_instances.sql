SELECT instance_name, service_name, region,
       CAST(round_even(sum(CAST(cost AS DECIMAL(38,12))), 2) AS DOUBLE) AS total_cost,
       CAST(round_even(sum(CAST(usage_quantity AS DECIMAL(38,12))), 2) AS DOUBLE) AS total_usage,
       count(DISTINCT billing_month) AS months_active
FROM loaded
WHERE instance_name IS NOT NULL AND service_name IS NOT NULL AND region IS NOT NULL
GROUP BY instance_name, service_name, region
ORDER BY total_cost DESC, instance_name, service_name, region
LIMIT 10
