WITH totals AS (
    SELECT e.sourcesystemkey, employee_id, title, count(DISTINCT document_id) AS documents,
           count(DISTINCT customer_id) AS customers, coalesce(sum(totalamount), 0) AS amount
    FROM all_employees e LEFT JOIN sales USING (employee_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (sourcesystemkey),
       rank() OVER (PARTITION BY sourcesystemkey ORDER BY amount DESC) AS rank
FROM totals
