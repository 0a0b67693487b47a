SELECT exchange_rate_used, native_total, converted_total, native_total / exchange_rate_used AS expected_total,
       abs(converted_total - native_total / exchange_rate_used) < 0.01 AS matches
FROM (SELECT l.exchange_rate_used,
             sum(CASE WHEN regexp_full_match(r.cost, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN CAST(r.cost AS DOUBLE) ELSE 0.0 END) AS native_total,
             sum(l.cost) AS converted_total
      FROM loaded AS l
      JOIN (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, cost FROM export_lines) AS r
        ON l.file_id = r.file_id AND l.line_no = r.line_no
      GROUP BY l.exchange_rate_used)
