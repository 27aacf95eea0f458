SELECT invoicelineid, sourcesystemkey, datekey, customer_id, employee_id, product_id,
       quantity::INT AS salesquantity, price AS unitprice, totalamount
FROM sales
WHERE sourcesystemkey = 'CHN'
