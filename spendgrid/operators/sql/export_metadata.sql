SELECT file_id, file_name, account_name, account_owner_id, meta_month AS billing_month,
       created AS created_time, currency, currency_rate_text, rate AS exchange_rate_used,
       NOT (regexp_full_match(currency_rate_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND TRY_CAST(currency_rate_text AS DOUBLE) <> 0) IS TRUE AS used_fallback,
       is_partial
FROM file_meta WHERE file_id IN (SELECT file_id FROM export_lines)
