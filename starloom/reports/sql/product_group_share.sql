WITH totals AS (
    SELECT sourcesystemkey, calendar_year AS year, product_group,
           count(DISTINCT product_id) AS products, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(totalamount), 0) AS amount
    FROM sales
    GROUP BY ALL
)
SELECT *, amount::DOUBLE
          / nullif(sum(amount) OVER (PARTITION BY sourcesystemkey, year), 0)::DOUBLE AS share
FROM totals
