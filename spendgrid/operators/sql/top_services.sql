SELECT row_number() OVER (ORDER BY total_cost DESC, service_name) AS rank, service_name, total_cost
FROM (SELECT service_name, sum(cost) AS total_cost FROM loaded WHERE service_name IS NOT NULL
      GROUP BY service_name ORDER BY total_cost DESC, service_name LIMIT 10)
