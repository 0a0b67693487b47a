SELECT region, total_cost, total_cost / sum(total_cost) OVER () * 100 AS share_pct
FROM (SELECT region, sum(cost) AS total_cost FROM loaded
      WHERE NOT is_partial_month AND region IS NOT NULL GROUP BY region
      ORDER BY total_cost DESC, region LIMIT 8)
