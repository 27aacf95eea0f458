WITH entered AS (
    SELECT *, coalesce(year(day), 0)::INT AS batch
    FROM sales LEFT JOIN parsed ON raw = entrytime
    WHERE sourcesystemkey = 'NWD'
)
SELECT batch, count(*) AS fact_rows, count(*) FILTER (year(date) < batch) AS late_rows,
       coalesce(sum(totalamount), 0) AS amount,
       (sum(count(*)) OVER (ORDER BY batch) - count(*) + 1)::BIGINT AS first_key,
       (sum(count(*)) OVER (ORDER BY batch))::BIGINT AS last_key
FROM entered
GROUP BY batch
