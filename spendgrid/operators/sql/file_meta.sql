-- Parsed metadata of every export file whose name matches *instances-*.csv:
-- CSV fields of the two metadata lines paired by position, empty keys or
-- values dropped, the last of a repeated key kept.
SELECT
    file_id, file_name, arrived_at, has_currency,
    list_filter(pairs, lambda e: e.k = 'Account Name')[-1].v AS account_name,
    list_filter(pairs, lambda e: e.k = 'Account Owner ID')[-1].v AS account_owner_id,
    list_filter(pairs, lambda e: e.k = 'Currency')[-1].v AS currency,
    list_filter(pairs, lambda e: e.k = 'Currency Rate')[-1].v AS currency_rate_text,
        list_filter(pairs, lambda e: e.k = 'Billing Month')[-1].v AS meta_month,
        coalesce(list_filter(pairs, lambda e: e.k = 'Created Time')[-1].v,
                 list_filter(pairs, lambda e: e.k = 'Creation Date')[-1].v) AS created,
        CASE WHEN regexp_full_match(list_filter(pairs, lambda e: e.k = 'Currency Rate')[-1].v,
                                    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND TRY_CAST(list_filter(pairs, lambda e: e.k = 'Currency Rate')[-1].v AS DOUBLE) <> 0
             THEN CAST(list_filter(pairs, lambda e: e.k = 'Currency Rate')[-1].v AS DOUBLE)
             ELSE 5.55 END AS rate,
        coalesce(
            strftime(TRY_CAST(regexp_replace(
                CASE WHEN regexp_full_match(coalesce(list_filter(pairs, lambda e: e.k = 'Created Time')[-1].v,
                                                     list_filter(pairs, lambda e: e.k = 'Creation Date')[-1].v),
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
                     THEN coalesce(list_filter(pairs, lambda e: e.k = 'Created Time')[-1].v,
                                   list_filter(pairs, lambda e: e.k = 'Creation Date')[-1].v) END,
                '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP), '%Y-%m')
            = list_filter(pairs, lambda e: e.k = 'Billing Month')[-1].v, false) AS is_partial
    FROM (
        SELECT
            file_id, file_name, arrived_at, coalesce(list_contains(header, 'Currency'), false) AS has_currency,
            list_filter(
                list_transform(range(1, len(ks) + 1), lambda i: {'k': ks[i], 'v': vs[i]}),
                lambda e: e.k IS NOT NULL AND e.v IS NOT NULL AND e.k <> '' AND e.v <> ''
            ) AS pairs
        FROM (
            SELECT
                file_id, file_name, arrived_at, header,
                list_transform(regexp_extract_all(meta_keys_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                    lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                              THEN replace(x[2:-2], '""', '"') ELSE x END) AS ks,
                list_transform(regexp_extract_all(meta_values_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                    lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                              THEN replace(x[2:-2], '""', '"') ELSE x END) AS vs
            FROM export_files
            WHERE file_name LIKE '%instances-%.csv'
        )
    )
