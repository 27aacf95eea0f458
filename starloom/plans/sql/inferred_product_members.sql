-- Without productkey, whose order is open.
SELECT item AS product_id, min(datekey) AS first_datekey, count(*) AS fact_rows,
       coalesce(sum(totalamount), 0) AS amount
FROM sales s
WHERE item IS NOT NULL AND s.product_id IS NULL
GROUP BY item
