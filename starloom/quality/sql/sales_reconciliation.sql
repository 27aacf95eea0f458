WITH per_line AS (
    SELECT sourcesystemkey,
           (SELECT count(*) FROM all_headers h
            WHERE h.sourcesystemkey = l.sourcesystemkey
              AND h.document_id = l.document_id) AS headers
    FROM all_lines l
),
shops AS (SELECT unnest(['CHN', 'NWD']) AS sourcesystemkey),
going_in AS (
    SELECT sourcesystemkey, count(headers) AS input_lines,
           count(*) FILTER (headers = 0) AS dropped_lines,
           coalesce(sum(headers - 1) FILTER (headers > 0), 0)::BIGINT AS extra_rows
    FROM shops LEFT JOIN per_line USING (sourcesystemkey)
    GROUP BY ALL
),
coming_out AS (
    SELECT sourcesystemkey, count(document_id) AS fact_rows,
           coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(totalamount), 0) AS amount,
           count(document_id) - count(datekey) AS null_datekey,
           count(document_id) - count(customer_id) AS null_customerkey,
           count(document_id) - count(employee_id) AS null_employeekey,
           count(document_id) - count(product_id) AS null_productkey
    FROM shops LEFT JOIN sales USING (sourcesystemkey)
    GROUP BY ALL
)
SELECT * FROM going_in JOIN coming_out USING (sourcesystemkey)
