WITH links (table_name, column_name, target, target_key) AS (
    VALUES ('music_invoiceline', 'invoiceid', 'music_invoice', 'invoiceid'),
           ('music_invoiceline', 'trackid', 'music_track', 'trackid'),
           ('music_invoice', 'customerid', 'music_customer', 'customerid'),
           ('music_customer', 'supportrepid', 'music_employee', 'employeeid'),
           ('music_track', 'genreid', 'music_genre', 'genreid'),
           ('goods_order_details', 'orderid', 'goods_orders', 'orderid'),
           ('goods_order_details', 'productid', 'goods_products', 'productid'),
           ('goods_orders', 'customerid', 'goods_customers', 'customerid'),
           ('goods_orders', 'employeeid', 'goods_employees', 'employeeid'),
           ('goods_products', 'categoryid', 'goods_categories', 'categoryid')
),
used AS (
    SELECT links.*, record ->> column_name AS id FROM links JOIN extract_rows USING (table_name)
),
known AS (
    SELECT target, record ->> target_key AS id
    FROM links JOIN extract_rows r ON r.table_name = target
)
SELECT table_name, column_name, id AS missing_id, count(*) AS row_count
FROM used ANTI JOIN known USING (target, id)
WHERE id IS NOT NULL
GROUP BY ALL
