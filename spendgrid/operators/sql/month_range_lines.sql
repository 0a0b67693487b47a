SELECT file_id, line_no, billing_month, cost FROM loaded WHERE billing_month BETWEEN '2024-07' AND '2025-06'
