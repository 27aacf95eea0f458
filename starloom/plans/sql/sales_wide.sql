SELECT sourcesystemkey, CASE WHEN calendar_year IS NOT NULL THEN date END AS date, customer_id,
       country, product_id, product_group, quantity::INT AS salesquantity, totalamount
FROM sales
