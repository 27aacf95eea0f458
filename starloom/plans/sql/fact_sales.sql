-- Without the surrogate keys, whose order is open.
SELECT datekey, sourcesystemkey, quantity::INT AS salesquantity, price AS unitprice, totalamount,
       customer_id, employee_id, product_id
FROM sales
