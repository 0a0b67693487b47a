SELECT file_id, line_no, cost FROM loaded WHERE cost = 0
