WITH grid AS (
    SELECT unnest(['CHN', 'NWD']) AS sourcesystemkey, day::DATE AS date
    FROM generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days (day)
),
spread AS (
    SELECT sourcesystemkey, date + age::INT AS date, age, totalamount, customer_id
    FROM (SELECT *, unnest(range(28)) AS age FROM sales WHERE calendar_year IS NOT NULL)
)
SELECT sourcesystemkey, date, coalesce(sum(totalamount) FILTER (age = 0), 0) AS amount,
       coalesce(sum(totalamount) FILTER (age < 7), 0) AS amount_7d,
       coalesce(sum(totalamount), 0) AS amount_28d, count(DISTINCT customer_id) AS customers_28d
FROM grid LEFT JOIN spread USING (sourcesystemkey, date)
GROUP BY ALL
