SELECT orderid,
       (SELECT moment FROM parsed WHERE raw = o.orderdate) AS orderdate,
       (SELECT moment FROM parsed WHERE raw = o.requireddate) AS requireddate,
       (SELECT moment FROM parsed WHERE raw = o.shippeddate) AS shippeddate,
       (SELECT moment FROM parsed WHERE raw = o.entrytime) AS entrytime
FROM goods_orders o
