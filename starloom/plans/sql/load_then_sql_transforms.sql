SELECT sourcesystemkey, year(date)::INT AS year, month(date)::INT AS month, count(*) AS fact_rows,
       coalesce(sum(totalamount), 0) AS amount, max(entrytime) AS last_entrytime
FROM sales
GROUP BY ALL
