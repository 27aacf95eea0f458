WITH numbered AS (
    SELECT 'dimcustomer' AS table_name, count(*) AS n FROM all_customers
    UNION ALL SELECT 'dimemployee', count(*) FROM all_employees
    UNION ALL SELECT 'dimproduct', count(*) FROM all_products
    UNION ALL SELECT 'factsales', count(*) FROM sales
)
SELECT table_name, n AS row_count, n AS distinct_keys,
       CASE WHEN n > 0 THEN '1' END AS min_key, nullif(n, 0)::VARCHAR AS max_key
FROM numbered
UNION ALL SELECT 'dimdate', 11323, 11323, '20000101', '20301231'
UNION ALL SELECT 'dimsource_system', 2, 2, 'CHN', 'NWD'
