WITH totals AS (
    SELECT sourcesystemkey, calendar_year AS year, product_id, productname,
           coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(totalamount), 0) AS amount
    FROM sales
    WHERE calendar_year IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT sourcesystemkey, year,
       (row_number() OVER (PARTITION BY sourcesystemkey, year
                           ORDER BY amount DESC, product_id))::INT AS rank,
       product_id, productname, units, amount
FROM totals
QUALIFY rank <= 10
