SELECT plan_name, sum(cost) AS total_cost FROM loaded WHERE plan_name IS NOT NULL GROUP BY plan_name
