-- Charges per account, month and invoice currency: the conversion is undone and the line's own currency looked up.
SELECT f.account_owner_id, l.billing_month, coalesce(f.currency, r.currency) AS currency,
       sum(l.cost * f.rate), sum(l.original_cost * f.rate), count(*), bool_or(l.is_partial_month)
FROM loaded AS l
JOIN file_meta AS f ON l.file_id = f.file_id
JOIN (SELECT DISTINCT file_id, line_no, currency FROM export_lines) AS r ON l.file_id = r.file_id AND l.line_no = r.line_no
GROUP BY 1, 2, 3
