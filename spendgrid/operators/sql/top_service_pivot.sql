WITH complete AS (SELECT * FROM loaded WHERE NOT is_partial_month),
top AS (SELECT service_name FROM complete WHERE service_name IS NOT NULL GROUP BY 1
        ORDER BY sum(cost) DESC, service_name LIMIT 5),
months AS (SELECT DISTINCT billing_month FROM complete WHERE billing_month IS NOT NULL)
SELECT m.billing_month, t.service_name,
       coalesce((SELECT sum(c.cost) FROM complete AS c
                 WHERE c.billing_month = m.billing_month AND c.service_name = t.service_name), 0.0) AS total_cost
FROM months AS m, top AS t
