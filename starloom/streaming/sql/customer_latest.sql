SELECT customerid, min(moment) OVER account AS first_order_at, moment AS last_order_at,
       orderid AS last_orderid, shipaddress, shipcity, shipcountry,
       count(DISTINCT orderid) OVER account AS order_count
FROM goods_orders JOIN parsed ON raw = orderdate
WHERE customerid IS NOT NULL
WINDOW account AS (PARTITION BY customerid)
QUALIFY row_number() OVER (account ORDER BY moment DESC, orderid DESC) = 1
