SELECT service_name, billing_month, total_cost,
       lag(billing_month) OVER w AS previous_month,
       lag(total_cost) OVER w AS previous_cost,
       total_cost - lag(total_cost) OVER w AS change,
       CASE WHEN lag(total_cost) OVER w <> 0
            THEN (total_cost - lag(total_cost) OVER w) / lag(total_cost) OVER w * 100 END AS change_pct
FROM (SELECT service_name, billing_month, sum(cost) AS total_cost FROM loaded
      WHERE service_name IS NOT NULL AND billing_month IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY service_name ORDER BY billing_month)
