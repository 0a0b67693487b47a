SELECT first_month, last_month, first_cost, last_cost,
       CASE WHEN first_cost <> 0 THEN (last_cost - first_cost) / first_cost * 100 END AS change_pct,
       CASE WHEN first_cost = 0 THEN NULL
            WHEN (last_cost - first_cost) / first_cost * 100 > 0 THEN 'increasing' ELSE 'decreasing' END AS direction
FROM (SELECT min(billing_month) AS first_month, max(billing_month) AS last_month,
             arg_min(total_cost, billing_month) AS first_cost, arg_max(total_cost, billing_month) AS last_cost,
             count(*) AS months
      FROM (SELECT billing_month, sum(cost) AS total_cost FROM loaded
            WHERE billing_month IS NOT NULL GROUP BY billing_month))
WHERE months >= 2
