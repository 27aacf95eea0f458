SELECT sourcesystemkey, document_id, datekey, buyer AS customer_id, item AS product_id,
       quantity::INT AS salesquantity, price AS unitprice, totalamount
FROM sales
