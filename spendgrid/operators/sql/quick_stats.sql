SELECT coalesce(sum(cost), 0) AS total_cost,
       coalesce(sum(cost), 0) / nullif(count(DISTINCT billing_month), 0) AS avg_monthly_cost,
       count(DISTINCT service_name) AS unique_services,
       count(DISTINCT instance_name) AS unique_instances
FROM loaded
