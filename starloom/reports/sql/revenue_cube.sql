SELECT grouping(sourcesystemkey, calendar_year, country)::INT AS level, sourcesystemkey,
       calendar_year AS year, country, count(*) AS fact_rows,
       coalesce(sum(totalamount), 0) AS amount, count(DISTINCT customer_id) AS customers
FROM sales
GROUP BY CUBE (sourcesystemkey, calendar_year, country)
HAVING count(*) > 0
