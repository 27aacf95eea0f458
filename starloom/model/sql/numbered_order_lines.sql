SELECT row_number() OVER (ORDER BY productid, orderid, quantity NULLS LAST) AS linekey,
       productid, orderid, quantity
FROM goods_order_details
