-- Without factsalekey, whose order is open.
SELECT invoicelineid, datekey, customer_id, employee_id, product_id,
       quantity::INT AS salesquantity, totalamount
FROM sales
WHERE sourcesystemkey = 'CHN'
