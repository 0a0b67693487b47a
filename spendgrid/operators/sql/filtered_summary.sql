SELECT count(*) AS record_count,
       coalesce(sum(cost), 0) AS total_cost,
       coalesce(sum(original_cost), 0) AS original_cost,
       coalesce(sum(original_cost), 0) - coalesce(sum(cost), 0) AS savings,
       CASE WHEN sum(original_cost) > 0
            THEN (sum(original_cost) - sum(cost)) / sum(original_cost) * 100 ELSE 0 END AS savings_pct,
       count(DISTINCT service_name) AS unique_services,
       count(DISTINCT instance_name) AS unique_instances,
       min(billing_month) AS first_month, max(billing_month) AS last_month,
       'and' AS logic, false AS exclude
FROM loaded
WHERE regexp_matches(instance_name, '.*PROD.*', 'i') AND regexp_matches(service_name, '.*Power Virtual Server.*', 'i')
