SELECT billing_month, sum(cost) AS total_cost, count(*) AS record_count
FROM loaded WHERE billing_month IS NOT NULL GROUP BY billing_month
