WITH totals AS (
    SELECT sourcesystemkey, date_trunc('month', date)::DATE AS month,
           coalesce(sum(totalamount), 0) AS amount
    FROM sales
    WHERE calendar_year IS NOT NULL
    GROUP BY ALL
)
SELECT t.*,
       sum(t.amount) OVER (PARTITION BY t.sourcesystemkey, year(t.month) ORDER BY t.month)
           AS year_to_date,
       (t.amount - m.amount)::DOUBLE / nullif(m.amount, 0)::DOUBLE AS month_growth,
       (t.amount - y.amount)::DOUBLE / nullif(y.amount, 0)::DOUBLE AS year_growth
FROM totals t
LEFT JOIN totals m ON m.sourcesystemkey = t.sourcesystemkey AND m.month = t.month - INTERVAL 1 MONTH
LEFT JOIN totals y ON y.sourcesystemkey = t.sourcesystemkey AND y.month = t.month - INTERVAL 1 YEAR
