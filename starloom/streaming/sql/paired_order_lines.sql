SELECT document_id AS orderid, substr(item, 5)::BIGINT AS productid, substr(buyer, 5) AS customerid,
       datekey, quantity, totalamount
FROM sales
WHERE sourcesystemkey = 'NWD'
