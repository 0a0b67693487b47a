SELECT billing_month, sum(cost) AS total_cost, bool_or(is_partial_month) AS is_partial
FROM loaded WHERE billing_month IS NOT NULL GROUP BY billing_month
