SELECT row_number() OVER (ORDER BY total_cost DESC, instance_name) AS rank, instance_name, total_cost, service_name
FROM (SELECT instance_name, sum(cost) AS total_cost, arg_min(service_name, (file_name, line_no)) AS service_name
      FROM loaded WHERE instance_name IS NOT NULL GROUP BY instance_name
      ORDER BY total_cost DESC, instance_name LIMIT 10)
