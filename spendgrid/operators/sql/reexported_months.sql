SELECT split_part(l.file_name, '-instances-', 1) AS account, l.billing_month,
       count(DISTINCT l.file_id) AS file_count, sum(l.cost) AS total_cost,
       timezone('UTC', min(f.arrived_at)) AS first_arrived, timezone('UTC', max(f.arrived_at)) AS last_arrived
FROM loaded AS l JOIN export_files AS f ON l.file_id = f.file_id
WHERE l.billing_month IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT l.file_id) >= 2
