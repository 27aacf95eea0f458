-- Files run in the order of their names as text, so this one comes after 10_sales.sql.
DROP TABLE IF EXISTS monthly_sales;

CREATE TABLE monthly_sales (
    sourcesystemkey STRING,
    year INT,
    month INT,
    fact_rows BIGINT,
    amount DECIMAL(38, 4),
    last_entrytime STRING
);

INSERT INTO monthly_sales
SELECT sourcesystemkey, year(sold_at), month(sold_at),
       count(*), coalesce(sum(amount), 0), max(entrytime)
FROM sales
GROUP BY ALL;
