SELECT product_id, max(date) FILTER (year(date) < 2024) AS last_sold,
       count(document_id) = 0 AS never_sold
FROM all_products LEFT JOIN sales USING (product_id)
GROUP BY product_id
HAVING count(*) FILTER (year(date) = 2024) = 0
