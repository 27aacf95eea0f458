-- Terms shared by all cross-check statements. Ids carry their source prefix throughout.
WITH date_texts AS (
    SELECT unnest([invoicedate, entrytime]) AS raw FROM music_invoice
    UNION SELECT unnest([orderdate, requireddate, shippeddate, entrytime]) FROM goods_orders
    UNION SELECT unnest([birthdate, hiredate]) FROM music_employee
    UNION SELECT unnest([birthdate, hiredate]) FROM goods_employees
    UNION SELECT updatedby FROM goods_products
),
parsed AS (
    SELECT raw, moment, moment::DATE AS day
    FROM (
        SELECT raw,
               TRY_CAST(left(regexp_replace(text, '(:\d\d(\.\d+)?)(Z|[+-]\d\d:\d\d)$', '\1'), 26)
                        AS TIMESTAMP) AS moment
        FROM (SELECT raw, trim(raw, ' ') AS text FROM date_texts)
        WHERE text NOT LIKE '0000%' AND regexp_full_match(text,
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?')
    )
    WHERE moment IS NOT NULL
),
all_customers AS (
    SELECT 'CHN' AS sourcesystemkey, 'CHN_' || customerid AS customer_id, company, address, city,
           state, postalcode, country, phone, email, fax, 'CHN_' || supportrepid AS rep
    FROM music_customer
    UNION ALL
    SELECT 'NWD', 'NWD_' || customerid, companyname, address, city,
           region, postalcode, country, phone, NULL, fax, NULL
    FROM goods_customers
),
all_employees AS (
    SELECT 'CHN' AS sourcesystemkey, 'CHN_' || employeeid AS employee_id,
           'CHN_' || reportsto AS manager, firstname, lastname, title, hiredate, country
    FROM music_employee
    UNION ALL
    SELECT 'NWD', 'NWD_' || employeeid,
           'NWD_' || reportsto, firstname, lastname, title, hiredate, country
    FROM goods_employees
),
all_products AS (
    SELECT 'CHN' AS sourcesystemkey, 'CHN_' || trackid AS product_id, t.name AS productname,
           t.genreid AS group_id, g.name AS product_group, composer
    FROM music_track t LEFT JOIN music_genre g USING (genreid)
    UNION ALL
    SELECT 'NWD', 'NWD_' || productid, productname, p.categoryid, categoryname, NULL
    FROM goods_products p LEFT JOIN goods_categories USING (categoryid)
),
all_headers AS (
    SELECT h.*, day AS date, strftime(day, '%Y%m%d')::INT AS datekey,
           CASE WHEN year(day) BETWEEN 2000 AND 2030 THEN year(day)::INT END AS calendar_year
    FROM (
        SELECT 'CHN' AS sourcesystemkey, invoiceid AS document_id, 'CHN_' || customerid AS buyer,
               NULL AS seller, invoicedate AS date_text, entrytime
        FROM music_invoice
        UNION ALL
        SELECT 'NWD', orderid, 'NWD_' || customerid, 'NWD_' || employeeid, orderdate, entrytime
        FROM goods_orders
    ) h LEFT JOIN parsed ON raw = date_text
),
all_lines AS (
    SELECT *,
           CASE WHEN NOT isnan(unitprice) THEN unitprice::VARCHAR END::DECIMAL(18, 4) AS price,
           (quantity::DECIMAL(19, 0) * price)::DECIMAL(29, 4) AS totalamount
    FROM (
        SELECT 'CHN' AS sourcesystemkey, invoiceid AS document_id, invoicelineid,
               'CHN_' || trackid AS item, unitprice, quantity, NULL AS discount
        FROM music_invoiceline
        UNION ALL
        SELECT 'NWD', orderid, NULL, 'NWD_' || productid, unitprice, quantity, discount
        FROM goods_order_details
    )
),
sales AS (
    SELECT l.*, h.* EXCLUDE (sourcesystemkey, document_id), c.customer_id, c.country,
           e.employee_id, p.product_id, p.productname, p.group_id, p.product_group
    FROM all_lines l
    JOIN all_headers h USING (sourcesystemkey, document_id)
    LEFT JOIN all_customers c ON c.customer_id = h.buyer
    LEFT JOIN all_employees e ON e.employee_id = coalesce(h.seller, c.rep)
    LEFT JOIN all_products p ON p.product_id = l.item
),
extract_rows AS (
    SELECT 'music_customer' AS table_name, to_json(t) AS record FROM music_customer t
    UNION ALL SELECT 'music_employee', to_json(t) FROM music_employee t
    UNION ALL SELECT 'music_genre', to_json(t) FROM music_genre t
    UNION ALL SELECT 'music_track', to_json(t) FROM music_track t
    UNION ALL SELECT 'music_invoice', to_json(t) FROM music_invoice t
    UNION ALL SELECT 'music_invoiceline', to_json(t) FROM music_invoiceline t
    UNION ALL SELECT 'goods_customers', to_json(t) FROM goods_customers t
    UNION ALL SELECT 'goods_products', to_json(t) FROM goods_products t
    UNION ALL SELECT 'goods_orders', to_json(t) FROM goods_orders t
    UNION ALL SELECT 'goods_order_details', to_json(t) FROM goods_order_details t
    UNION ALL SELECT 'goods_employees', to_json(t)
              FROM (SELECT * REPLACE (hex(photo) AS photo) FROM goods_employees) t
    UNION ALL SELECT 'goods_categories', to_json(t)
              FROM (SELECT * REPLACE (hex(picture) AS picture) FROM goods_categories) t
),
extract_columns AS (
    SELECT table_name, column_name, data_type, ordinal_position,
           replace(replace(table_name, 'music_', 'cnk_raw_'), 'goods_', 'nw_raw_') AS raw_name,
           data_type = 'VARCHAR' AND regexp_matches(column_name, 'date|time') AS is_timestamp
    FROM information_schema.columns
),
extract_cells AS (
    SELECT c.*, moment, CASE WHEN is_timestamp THEN moment::VARCHAR ELSE cell END AS landed_cell
    FROM (
        SELECT extract_columns.*, record ->> column_name AS cell
        FROM extract_rows JOIN extract_columns USING (table_name)
    ) c LEFT JOIN parsed ON raw = CASE WHEN is_timestamp THEN cell END
)
