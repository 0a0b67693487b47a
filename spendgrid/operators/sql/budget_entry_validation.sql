WITH spans AS (
    SELECT entry_id, group_name, entry_pos, period, upper(period) AS p, trim(value) AS v FROM budget_entries
),
parsed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(p, '(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)-[0-9]{2}')
                THEN make_date(2000 + CAST(p[5:6] AS INT),
                     list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], p[1:3]), 1)
            WHEN regexp_full_match(p, '[0-9]{4}-(0[1-9]|1[0-2])')
                THEN make_date(CAST(p[1:4] AS INT), CAST(p[6:7] AS INT), 1)
            WHEN regexp_full_match(p, 'Q[1-4]-[0-9]{2}')
                THEN make_date(2000 + CAST(p[4:5] AS INT), CAST(p[2:2] AS INT) * 3 - 2, 1)
            WHEN regexp_full_match(p, 'H[12]-[0-9]{2}')
                THEN make_date(2000 + CAST(p[4:5] AS INT), CAST(p[2:2] AS INT) * 6 - 5, 1)
            WHEN regexp_full_match(p, '(ANNUAL|YEAR)-[0-9]{2}')
                THEN make_date(2000 + CAST(right(p, 2) AS INT), 1, 1)
        END AS start,
        CASE
            WHEN regexp_full_match(p, '(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)-[0-9]{2}') THEN 1
            WHEN regexp_full_match(p, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 1
            WHEN regexp_full_match(p, 'Q[1-4]-[0-9]{2}') THEN 3
            WHEN regexp_full_match(p, 'H[12]-[0-9]{2}') THEN 6
            WHEN regexp_full_match(p, '(ANNUAL|YEAR)-[0-9]{2}') THEN 12
        END AS months
    FROM spans
),
classified AS (
    SELECT entry_id, group_name, entry_pos, period, start, months,
        CASE WHEN start IS NULL THEN 'invalid_period'
             WHEN lower(v) = 'planned' THEN 'unlimited'
             WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'amount'
             ELSE 'zero' END AS kind,
        CASE WHEN start IS NULL OR lower(v) = 'planned' THEN NULL
             WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(v AS DOUBLE)
             ELSE 0.0 END AS amount
    FROM parsed
)
SELECT entry_id, group_name, period, kind, amount, CASE WHEN start IS NOT NULL THEN CAST(months AS BIGINT) END AS months_covered
FROM classified
