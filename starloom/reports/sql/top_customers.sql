WITH totals AS (
    SELECT sourcesystemkey, nullif(lower(trim(country, ' ')), '') AS country, customer_id,
           count(DISTINCT document_id) AS documents, coalesce(sum(totalamount), 0) AS amount
    FROM sales
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT sourcesystemkey, country,
       (row_number() OVER (PARTITION BY sourcesystemkey, country
                           ORDER BY amount DESC, customer_id))::INT AS rank,
       customer_id, documents, amount
FROM totals
QUALIFY rank <= 10
