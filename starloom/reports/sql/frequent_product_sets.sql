WITH RECURSIVE items AS (SELECT DISTINCT orderid, productid FROM goods_order_details),
total AS (SELECT count(DISTINCT orderid) AS n FROM items),
found AS (
    SELECT orderid, [productid] AS members FROM items
    UNION ALL
    SELECT orderid, list_append(members, productid)
    FROM found JOIN items USING (orderid)
    WHERE productid > members[-1] AND len(members) < 4
    QUALIFY count(*) OVER (PARTITION BY members, productid)
            >= greatest(10, (SELECT n FROM total) / 1000)
)
SELECT array_to_string(members, ',') AS products, len(members)::INT AS set_size,
       count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
FROM found
WHERE len(members) > 1
GROUP BY members
