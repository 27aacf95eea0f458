WITH totals AS (
    SELECT sourcesystemkey, customer_id, (DATE '2025-01-01' - max(date))::INT AS recency_days,
           count(DISTINCT document_id) AS frequency, coalesce(sum(totalamount), 0) AS amount
    FROM sales
    WHERE customer_id IS NOT NULL AND date < DATE '2025-01-01'
    GROUP BY ALL
)
SELECT * EXCLUDE (sourcesystemkey),
       (1 + 5 * (rank() OVER (shop ORDER BY recency_days DESC) - 1) // count(*) OVER shop)::INT
           AS r_score,
       (1 + 5 * (rank() OVER (shop ORDER BY frequency) - 1) // count(*) OVER shop)::INT AS f_score,
       (1 + 5 * (rank() OVER (shop ORDER BY amount) - 1) // count(*) OVER shop)::INT AS m_score
FROM totals
WINDOW shop AS (PARTITION BY sourcesystemkey)
