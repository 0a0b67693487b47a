WITH -- Each month's cost per service against the billed month before, split by what moved it.
costs AS (
    SELECT billing_month, service_name, instance_name, sum(cost) AS cost
    FROM loaded WHERE billing_month IS NOT NULL AND NOT is_partial_month
    GROUP BY ALL
),
months AS (
    SELECT billing_month AS m, lag(billing_month) OVER (ORDER BY billing_month) AS p
    FROM (SELECT DISTINCT billing_month FROM costs)
),
present AS (SELECT m, c.* FROM months JOIN costs AS c ON c.billing_month = m WHERE p IS NOT NULL),
earlier AS (SELECT m, c.* FROM months JOIN costs AS c ON c.billing_month = p),
pairs AS (
    SELECT coalesce(a.m, b.m) AS m, CASE WHEN a.m IS NULL THEN b.service_name ELSE a.service_name END AS service_name,
           a.m IS NULL AS gone, b.m IS NULL AS new, a.cost AS now, b.cost AS before
    FROM present AS a FULL JOIN earlier AS b
      ON a.m = b.m AND a.service_name IS NOT DISTINCT FROM b.service_name
     AND a.instance_name IS NOT DISTINCT FROM b.instance_name
)
SELECT m, service_name, coalesce(sum(before), 0), coalesce(sum(now) FILTER (new), 0),
       coalesce(sum(before) FILTER (gone), 0), coalesce(sum(now - before) FILTER (now > before), 0),
       coalesce(sum(before - now) FILTER (now < before), 0), coalesce(sum(now), 0),
       count(*) FILTER (new), count(*) FILTER (gone)
FROM pairs GROUP BY m, service_name
