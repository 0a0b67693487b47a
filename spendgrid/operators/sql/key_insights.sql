WITH complete AS (SELECT * FROM loaded WHERE NOT is_partial_month),
m AS (SELECT billing_month, sum(cost) AS c FROM complete WHERE billing_month IS NOT NULL GROUP BY 1),
s AS (SELECT service_name, sum(cost) AS c FROM complete WHERE service_name IS NOT NULL GROUP BY 1),
r AS (SELECT region, sum(cost) AS c FROM complete WHERE region IS NOT NULL GROUP BY 1)
SELECT
    (SELECT billing_month FROM m ORDER BY c DESC, billing_month LIMIT 1) AS highest_month,
    (SELECT c FROM m ORDER BY c DESC, billing_month LIMIT 1) AS highest_month_cost,
    (SELECT billing_month FROM m ORDER BY c, billing_month LIMIT 1) AS lowest_month,
    (SELECT c FROM m ORDER BY c, billing_month LIMIT 1) AS lowest_month_cost,
    (SELECT service_name FROM s ORDER BY c DESC, service_name LIMIT 1) AS top_service,
    (SELECT c FROM s ORDER BY c DESC, service_name LIMIT 1) AS top_service_cost,
    (SELECT region FROM r ORDER BY c DESC, region LIMIT 1) AS top_region,
    (SELECT c FROM r ORDER BY c DESC, region LIMIT 1) AS top_region_cost
