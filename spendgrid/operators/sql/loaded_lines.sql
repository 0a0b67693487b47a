-- Loaded billing lines: accepted export files, replayed copies once,
-- plain-decimal numbers (else 0), amounts divided by the file's rate.
SELECT
    l.file_id, l.line_no, m.file_name,
    coalesce(m.meta_month, l.billing_month) AS billing_month,
    l.service_name, l.instance_name, l.plan_name, l.region, l.resource,
    l.consumer_id, l.account_id, l.resource_group,
    CASE WHEN regexp_full_match(l.usage_quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(l.usage_quantity AS DOUBLE) ELSE 0.0 END AS usage_quantity,
    CASE WHEN regexp_full_match(l.usage, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(l.usage AS DOUBLE) ELSE 0.0 END AS usage,
    CASE WHEN regexp_full_match(l.original_cost, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(l.original_cost AS DOUBLE) ELSE 0.0 END / m.rate AS original_cost,
    CASE WHEN regexp_full_match(l.volume_cost, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(l.volume_cost AS DOUBLE) ELSE 0.0 END / m.rate AS volume_cost,
    CASE WHEN regexp_full_match(l.cost, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(l.cost AS DOUBLE) ELSE 0.0 END / m.rate AS cost,
    CASE WHEN regexp_full_match(l.currency_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(l.currency_rate AS DOUBLE) ELSE 0.0 END AS currency_rate,
    CASE WHEN m.has_currency THEN 'USD' END AS currency,
    m.rate AS exchange_rate_used,
    m.is_partial AS is_partial_month
FROM (SELECT DISTINCT ON (file_id, line_no) * FROM export_lines) AS l
JOIN file_meta AS m ON l.file_id = m.file_id
