SELECT sourcesystemkey, datekey, count(*) AS fact_rows,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(totalamount), 0) AS amount,
       count(DISTINCT customer_id) AS customers, count(DISTINCT employee_id) AS employees,
       count(DISTINCT product_id) AS products
FROM sales
GROUP BY ALL
