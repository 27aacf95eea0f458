WITH totals AS (
    SELECT sourcesystemkey, product_id, sum(totalamount) AS amount
    FROM sales
    WHERE product_id IS NOT NULL
    GROUP BY ALL
    HAVING amount > 0
),
ranked AS (
    SELECT product_id, amount, row_number() OVER best_first AS rank,
           sum(amount) OVER best_first AS cumulative_amount,
           sum(amount) OVER (PARTITION BY sourcesystemkey) AS total
    FROM totals
    WINDOW best_first AS (PARTITION BY sourcesystemkey ORDER BY amount DESC, product_id)
)
SELECT * EXCLUDE (total),
       CASE WHEN cumulative_amount - amount < total * 0.8 THEN 'A'
            WHEN cumulative_amount - amount < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
