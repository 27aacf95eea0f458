WITH keyed AS (
    SELECT table_name, regexp_replace(record, ':-0\.0\b', ':0.0', 'g') AS whole_row,
           CASE table_name
               WHEN 'music_invoice' THEN record ->> 'invoiceid'
               WHEN 'music_invoiceline' THEN record ->> 'invoicelineid'
               WHEN 'goods_orders' THEN record ->> 'orderid'
               WHEN 'music_customer' THEN record ->> 'email'
               ELSE (record ->> 'orderid') || '|' || (record ->> 'productid')
           END AS key_value
    FROM extract_rows
    WHERE table_name IN ('music_invoice', 'music_invoiceline', 'goods_orders', 'music_customer',
                         'goods_order_details')
)
SELECT table_name, key_value,
       CASE WHEN key_value IS NULL THEN 'null' ELSE 'duplicate' END AS violation,
       count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM keyed
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
